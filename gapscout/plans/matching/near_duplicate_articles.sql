WITH postings AS {{article_tokens}}
SELECT one.article_id, other.article_id AS other_article_id,
    count(*) / (one.n_tokens + other.n_tokens - count(*)) AS similarity
FROM postings AS one JOIN postings AS other ON one.token = other.token AND one.article_id < other.article_id
GROUP BY one.article_id, other.article_id, one.n_tokens, other.n_tokens
HAVING similarity >= 0.8
