SELECT DISTINCT ON (query, trend_onset_date) query, trend_onset_date,
    count(article_id) OVER (PARTITION BY query, trend_onset_date) AS n_articles,
    article_id AS first_article_id, gap_hours, coalesce(gap_status, 'no_coverage') AS gap_status
FROM {{trends_with_keywords}}
    LEFT JOIN (FROM {{match_candidates}} WHERE match_score >= 0.15) USING (query, trend_onset_date)
WHERE len(tokens) > 0
ORDER BY gap_hours, article_id
