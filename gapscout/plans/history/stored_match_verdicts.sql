WITH matches AS (
    SELECT DISTINCT query, trend_onset_date, article_id, calculated_at
    FROM {{dated_results}}
    WHERE gap_status <> 'no_coverage' AND article_id IS NOT NULL
),
answers AS (
    SELECT query, article_id, answer_id, make_timestamp(epoch_us(answered_at)) AS answered_at,
        CASE WHEN NOT ok THEN 'failed' WHEN {{normalized_text}} LIKE 'yes%' THEN 'yes' ELSE 'no' END AS verdict
    FROM (SELECT *, answer AS text FROM model_answers)
)
SELECT matches.*, answers.answer_id, answers.answered_at, coalesce(answers.verdict, 'never_asked') AS verdict,
    coalesce(latest.verdict, 'never_asked') AS current_verdict
FROM matches
    LEFT JOIN answers
        ON answers.query = matches.query AND answers.article_id = matches.article_id
            AND answers.answered_at <= calculated_at
    LEFT JOIN {{latest_verdicts}} AS latest ON latest.query = matches.query AND latest.article_id = matches.article_id
QUALIFY row_number() OVER (
    PARTITION BY matches.query, trend_onset_date, matches.article_id, calculated_at
    ORDER BY answers.answered_at DESC, answers.answer_id DESC) = 1
