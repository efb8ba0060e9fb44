WITH loaded AS (
    SELECT * EXCLUDE (pulled_at), TIMESTAMP '${run_time}' AS ingested_at
    FROM {{stream_api_load}}
    WHERE search_date BETWEEN DATE '${first_load_date}' AND DATE '${last_load_date}'
)
SELECT * FROM loaded
UNION ALL
SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at)
FROM search_daily
WHERE search_date NOT IN (SELECT search_date FROM loaded)
