WITH RECURSIVE pairs AS {{near_duplicate_articles}},
links AS (
    SELECT article_id, other_article_id FROM pairs UNION ALL SELECT other_article_id, article_id FROM pairs
),
reach AS (
    SELECT article_id, article_id AS reached FROM links
    UNION
    SELECT reach.article_id, other_article_id FROM reach JOIN links ON links.article_id = reached
)
SELECT article_id, min(reached) AS group_article_id, count(*) AS group_size FROM reach GROUP BY 1
