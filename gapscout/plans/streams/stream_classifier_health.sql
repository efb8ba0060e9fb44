WITH answers AS (
    SELECT make_timestamp(epoch_us(answered_at))::DATE - unnest(range(7))::INTEGER AS window_start, ok,
        coalesce({{normalized_text}}, '') AS answer
    FROM (SELECT * RENAME (answer AS text) FROM model_answers)
)
SELECT window_start, count(*) AS n_answers, count(*) FILTER (NOT ok) AS n_failed,
    count(*) FILTER (ok AND answer LIKE 'yes%') AS n_yes, count(*) FILTER (ok AND answer LIKE 'no%') AS n_no,
    n_answers - n_failed - n_yes - n_no AS n_unclear
FROM answers
GROUP BY 1
