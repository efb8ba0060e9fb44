SELECT article_id, publish_date,
    min(hours) AS hours_to_first_call,
    min(hours) FILTER (WHERE verdict <> 'failed') AS hours_to_first_answer,
    min(hours) FILTER (WHERE verdict = 'yes') AS hours_to_first_yes
FROM (
    SELECT *, (epoch_us(answered_at) - epoch_us(publish_date)) / 3600e6 AS hours
    FROM (SELECT DISTINCT article_id, publish_date FROM {{articles_load}})
        JOIN {{verdict_of_each_answer}} USING (article_id)
)
WHERE hours BETWEEN 0 AND 14 * 24
GROUP BY ALL
