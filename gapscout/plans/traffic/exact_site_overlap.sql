-- The true counts that approx_site_overlap estimates.
WITH searches AS (
    SELECT DISTINCT date_trunc('month', search_date)::DATE AS month_start,
        lower(regexp_extract(page, '://([^/?#]*)', 1)) AS site, lower(query) AS query
    FROM search_daily
    WHERE site <> ''
),
sizes AS (SELECT month_start, site, count(*) AS n FROM searches GROUP BY ALL),
shared AS (
    SELECT month_start, one.site, other.site AS other_site, count(*) AS n
    FROM searches AS one JOIN searches AS other USING (month_start, query)
    GROUP BY ALL
),
pairs AS (
    SELECT month_start, one.site, other.site AS other_site, one.n AS n_queries, other.n AS n_other_queries
    FROM sizes AS one JOIN sizes AS other USING (month_start)
    WHERE one.site < other.site
)
SELECT pairs.*, n_queries + n_other_queries - coalesce(n, 0) AS n_either, coalesce(n, 0) AS n_shared
FROM pairs LEFT JOIN shared USING (month_start, site, other_site)
