WITH placed AS (
    SELECT nullif(lower(regexp_extract(page, '://([^/?#]*)', 1)), '') AS site, primary_section,
        date_trunc('week', search_date)::DATE AS week_start, lower(query) AS query, clicks, impressions
    FROM search_daily
        LEFT JOIN (SELECT canonical_url, min(primary_section) AS primary_section FROM cms_articles GROUP BY 1)
            ON regexp_extract(page, '^[^?#]*') = canonical_url
)
SELECT total_level::INTEGER AS total_level, CASE WHEN total_level & 4 = 0 THEN site END AS site,
    CASE WHEN total_level & 2 = 0 THEN primary_section END AS primary_section,
    CASE WHEN total_level & 1 = 0 THEN week_start END AS week_start, count(*) AS n_rows,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions,
    count(DISTINCT query) AS n_queries
FROM (SELECT *, unnest(range(8)) AS total_level FROM placed)
GROUP BY 1, 2, 3, 4
