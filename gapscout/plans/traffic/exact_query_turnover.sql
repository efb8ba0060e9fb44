-- The true counts that approx_query_turnover estimates.
WITH searches AS (
    SELECT DISTINCT nullif(lower(regexp_extract(page, '://([^/?#]*)', 1)), '') AS site,
        date_trunc('week', search_date)::DATE AS week_start, lower(query) AS query
    FROM search_daily
),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY site ORDER BY week_start) AS week_no FROM searches),
weeks AS (
    SELECT site, week_start, count(*) AS n_queries, count(*) FILTER (weeks_since = 1) AS n_kept,
        count(*) FILTER (weeks_since > 1) AS n_returned, count(*) FILTER (weeks_since IS NULL) AS n_new
    FROM (SELECT *, week_no - lag(week_no) OVER (PARTITION BY site, query ORDER BY week_no) AS weeks_since FROM numbered)
    GROUP BY ALL
)
SELECT site, week_start, lag(week_start) OVER in_order AS previous_week_start, n_queries, n_kept, n_returned, n_new,
    coalesce(lag(n_queries) OVER in_order, 0) - n_kept AS n_lost
FROM weeks
WINDOW in_order AS (PARTITION BY site ORDER BY week_start)
