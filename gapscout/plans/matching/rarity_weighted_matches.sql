WITH articles AS {{articles_with_keywords}},
frequencies AS (SELECT DISTINCT token, n_articles FROM {{article_tokens}}),
either AS (
    SELECT query, trend_onset_date, article_id, match_score, list_intersect(trend.tokens, articles.tokens) AS shared,
        unnest(list_distinct(trend.tokens || articles.tokens)) AS token
    FROM {{match_candidates}}
        JOIN {{trends_with_keywords}} AS trend USING (query, trend_onset_date)
        JOIN articles USING (article_id)
),
weighted AS (
    SELECT *, 1 + ln((1 + (SELECT count(*) FROM articles)) / (1 + coalesce(n_articles, 0))) AS weight
    FROM either LEFT JOIN frequencies USING (token)
)
SELECT query, trend_onset_date, article_id, match_score,
    sum(weight) FILTER (list_contains(shared, token)) / sum(weight) AS weighted_score
FROM weighted
GROUP BY ALL
