WITH articles AS (SELECT DISTINCT article_id, publish_date FROM {{articles_load}}),
candidates AS (SELECT query, trend_onset_date, count(*) AS n FROM {{match_candidates}} GROUP BY 1, 2),
confirmed AS (SELECT query, trend_onset_date, count(*) AS n FROM {{confirmed_matches}} GROUP BY 1, 2),
counts AS (
    SELECT query, trend_onset_date, len(tokens)::INTEGER AS n_tokens,
        (SELECT count(*) FROM articles
         WHERE publish_date BETWEEN (trend.trend_onset_date - 7)::TIMESTAMP
            AND (trend.trend_onset_date + 14)::TIMESTAMP) AS n_in_window,
        coalesce(candidates.n, 0) AS n_candidates, coalesce(confirmed.n, 0) AS n_confirmed
    FROM {{trends_with_keywords}} AS trend
        LEFT JOIN candidates USING (query, trend_onset_date)
        LEFT JOIN confirmed USING (query, trend_onset_date)
)
SELECT *, CASE 0 WHEN n_tokens THEN 'no_tokens' WHEN n_in_window THEN 'no_articles'
    WHEN n_candidates THEN 'no_overlap' WHEN n_confirmed THEN 'not_confirmed' ELSE 'covered' END AS outcome
FROM counts
