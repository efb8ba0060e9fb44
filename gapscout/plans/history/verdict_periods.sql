WITH instants AS (
    SELECT * FROM {{verdict_of_each_answer}}
    QUALIFY row_number() OVER (PARTITION BY query, article_id, answered_at ORDER BY answer_id DESC) = 1
), changes AS (
    SELECT *, lag(verdict) OVER (PARTITION BY query, article_id ORDER BY answered_at) AS previous_verdict
    FROM instants
    QUALIFY previous_verdict IS DISTINCT FROM verdict
)
SELECT query, article_id, verdict, previous_verdict, answered_at AS valid_from,
    lead(answered_at) OVER (PARTITION BY query, article_id ORDER BY answered_at) AS valid_to
FROM changes
