WITH results AS (SELECT *, dense_rank() OVER (ORDER BY run_date DESC) AS age FROM {{dated_results}}),
matches AS (
    SELECT *, age - dense_rank() OVER (PARTITION BY query, trend_onset_date, article_id ORDER BY age) AS period
    FROM results
    WHERE gap_status <> 'no_coverage' AND article_id IS NOT NULL
)
SELECT query, trend_onset_date, article_id, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
    count(DISTINCT run_date)::INTEGER AS n_runs, max(match_score) AS best_score, min(age) = 1 AS is_current
FROM matches
GROUP BY query, trend_onset_date, article_id, period
