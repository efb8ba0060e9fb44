SELECT search_date, query, page, clicks, impressions, ctr, avg_position, pulled_at
FROM {{api_rows_parse}} JOIN (
    SELECT search_date, max(pulled_at) AS pulled_at FROM {{api_pull_audit}} WHERE status = 'ok' GROUP BY 1
) USING (search_date, pulled_at)
