SELECT query, article_id,
    CASE WHEN NOT ok THEN 'failed' WHEN {{normalized_text}} LIKE 'yes%' THEN 'yes' ELSE 'no' END AS verdict,
    make_timestamp(epoch_us(answered_at)) AS answered_at,
    count(*) OVER (PARTITION BY query, article_id) AS n_answers
FROM (SELECT *, answer AS text FROM model_answers)
QUALIFY row_number() OVER (PARTITION BY query, article_id ORDER BY answered_at DESC, answer_id DESC) = 1
