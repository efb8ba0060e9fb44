SELECT *, count(*) OVER (PARTITION BY token) AS n_articles
FROM (SELECT article_id, unnest(tokens) AS token, len(tokens)::INTEGER AS n_tokens FROM {{articles_with_keywords}})
