WITH results AS {{current_results}},
best AS (
    SELECT DISTINCT ON (query, trend_onset_date) query, trend_onset_date, article_id, match_score, gap_hours,
        count(DISTINCT article_id) OVER (PARTITION BY query, trend_onset_date) AS n_articles
    FROM results
    WHERE gap_status <> 'no_coverage' AND article_id IS NOT NULL
    ORDER BY match_score DESC, gap_hours NULLS LAST, article_id
)
SELECT trend.*, coalesce(n_articles, 0) AS n_articles, article_id AS best_article_id, match_score, gap_hours
FROM (SELECT query, trend_onset_date, run_date, max(peak_impressions) AS peak_impressions FROM results GROUP BY ALL)
    AS trend
    LEFT JOIN best USING (query, trend_onset_date)
