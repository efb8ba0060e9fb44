WITH answers AS (
    SELECT query, article_id, answer_id, ok, epoch_us(answered_at) AS micros,
        CASE WHEN {{normalized_text}} LIKE 'yes%' THEN 'yes' ELSE 'no' END AS verdict
    FROM (SELECT *, answer AS text FROM model_answers)
)
SELECT failure.answer_id, failure.query, failure.article_id, make_timestamp(failure.micros) AS failed_at,
    later.answer_id AS next_answer_id, later.verdict AS next_verdict,
    (later.micros - failure.micros) / 3600000000 AS hours_to_recover
FROM (FROM answers WHERE NOT ok) AS failure
    LEFT JOIN (FROM answers WHERE ok) AS later
        ON later.query = failure.query AND later.article_id = failure.article_id AND later.micros > failure.micros
QUALIFY row_number() OVER (PARTITION BY failure.answer_id ORDER BY later.micros, later.answer_id DESC) = 1
