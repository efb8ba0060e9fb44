WITH stories AS (
    SELECT story_query, story_onset_date, story_size, story_peak,
        count(DISTINCT (query, trend_onset_date)) FILTER (article_id IS NOT NULL) AS n_covered_trends,
        count(DISTINCT article_id) AS n_articles,
        min(epoch_us(publish_date) - epoch_us(story_onset_date::TIMESTAMP)) / 3600000000 AS gap_hours
    FROM {{trend_story_clusters}}
        LEFT JOIN {{confirmed_matches}} USING (query, trend_onset_date)
        LEFT JOIN {{articles_load}} USING (article_id)
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN n_articles = 0 THEN 'no_coverage' ELSE {{status_of_gap_hours}} END AS gap_status FROM stories
