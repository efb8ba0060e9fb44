SELECT query, article_id, count(*) / (n_query_tokens + n_tokens - count(*)) AS match_score
FROM (SELECT *, count(*) OVER (PARTITION BY query) AS n_query_tokens FROM {{query_tokens}})
    JOIN {{article_tokens}} USING (token)
GROUP BY query, article_id, n_query_tokens, n_tokens
HAVING match_score >= 0.3
