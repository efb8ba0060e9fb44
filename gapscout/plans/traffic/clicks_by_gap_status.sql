WITH earliest AS (
    SELECT query, trend_onset_date, arg_min(gap_status, gap_hours) AS gap_status
    FROM {{confirmed_matches}}
    GROUP BY 1, 2
)
SELECT coalesce(gap_status, 'no_coverage') AS first_status, count(DISTINCT (query, trend_onset_date)) AS n_trends,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    coalesce(sum(clicks), 0) / sum(impressions) AS ctr
FROM {{trends_with_keywords}}
    JOIN {{query_day_totals}} USING (query)
    LEFT JOIN earliest USING (query, trend_onset_date)
WHERE len(tokens) > 0 AND search_date - trend_onset_date BETWEEN 0 AND run_days - 1
GROUP BY 1
