WITH open_trends AS (
    SELECT * FROM {{trends_with_keywords}}
        ANTI JOIN (FROM {{match_candidates}} WHERE match_score >= 0.15) USING (query, trend_onset_date)
),
excluded AS (
    SELECT *, {{keywords_of_text}} AS tokens
    FROM {{article_exclusion_audit}}
        JOIN (SELECT DISTINCT article_id, concat_ws(' ', headline, url_slug) AS text FROM cms_articles)
        USING (article_id)
)
SELECT query, trend_onset_date, article_id, reason, {{jaccard_of_one_and_other}} AS match_score,
    (epoch_us(publish_date) - epoch_us(trend_onset_date::TIMESTAMP)) / 3600000000 AS gap_hours
FROM open_trends AS one JOIN excluded AS other
    ON publish_date BETWEEN (trend_onset_date - 7)::TIMESTAMP AND (trend_onset_date + 14)::TIMESTAMP
WHERE match_score >= 0.15
