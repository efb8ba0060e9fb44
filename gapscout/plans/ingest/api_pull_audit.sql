WITH pages AS (
    SELECT *, start_row = coalesce(lag(start_row + row_limit) OVER site, 0)
        AND start_row IS DISTINCT FROM lag(start_row) OVER site
        AND (len(elements) < row_limit) = (lead(start_row) OVER site IS NULL) AS in_order
    FROM {{parsed_responses}}
    WINDOW site AS (PARTITION BY search_date, pulled_at, site_url ORDER BY start_row)
)
SELECT search_date, make_timestamp(epoch_us(pulled_at)) AS pulled_at, count(*) AS n_responses,
    count(*) FILTER (NOT readable) AS n_unreadable, sum(len(elements))::BIGINT AS n_rows,
    CASE WHEN n_unreadable > 0 THEN 'unreadable' WHEN NOT bool_and(in_order) THEN 'incomplete'
        WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS status
FROM pages
GROUP BY 1, 2
