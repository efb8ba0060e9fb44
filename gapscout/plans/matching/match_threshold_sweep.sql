WITH cells AS (
    SELECT threshold_pct::INTEGER AS threshold_pct,
        count(*) FILTER (match_score >= threshold_pct / 100 AND verdict = 'yes') AS true_yes,
        count(*) FILTER (match_score >= threshold_pct / 100 AND verdict = 'no') AS false_yes,
        count(*) FILTER (match_score < threshold_pct / 100 AND verdict = 'yes') AS missed_yes,
        count(*) FILTER (match_score < threshold_pct / 100 AND verdict = 'no') AS true_no
    FROM range(5, 55, 5) AS thresholds(threshold_pct) LEFT JOIN {{judged_candidates}} ON verdict IN ('yes', 'no')
    GROUP BY 1
)
SELECT *, true_yes / nullif(true_yes + false_yes, 0) AS precision_rate,
    true_yes / nullif(true_yes + missed_yes, 0) AS recall_rate
FROM cells
