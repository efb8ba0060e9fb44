WITH pulls AS (
    SELECT site_url, pulled AS last_pulled_at, lead(pulled) OVER (PARTITION BY site_url ORDER BY pulled) AS resumed_at
    FROM (SELECT DISTINCT site_url, make_timestamp(epoch_us(pulled_at)) AS pulled FROM api_responses)
)
SELECT site_url, last_pulled_at, last_pulled_at + INTERVAL 24 HOUR AS alert_at, resumed_at,
    (epoch_us(coalesce(resumed_at, TIMESTAMP '${run_time}')) - epoch_us(last_pulled_at)) / 3600000000 AS silent_hours
FROM pulls
WHERE alert_at < coalesce(resumed_at, TIMESTAMP '${run_time}')
