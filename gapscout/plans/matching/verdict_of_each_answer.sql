SELECT query, article_id, answer_id, make_timestamp(epoch_us(answered_at)) AS answered_at,
    CASE WHEN NOT ok THEN 'failed' WHEN {{normalized_text}} LIKE 'yes%' THEN 'yes' ELSE 'no' END AS verdict
FROM (SELECT *, answer AS text FROM model_answers)
