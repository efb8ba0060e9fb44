WITH placed AS (
    SELECT nullif(lower(regexp_extract(page, '://([^/?#]*)', 1)), '') AS site, primary_section,
        regexp_extract(page, '^[^?#]*') AS canonical_url, clicks, impressions
    FROM search_daily
        LEFT JOIN (SELECT canonical_url AS url, min(primary_section) AS primary_section FROM cms_articles GROUP BY 1)
            ON regexp_extract(page, '^[^?#]*') = url
),
nodes AS (
    SELECT depth::INTEGER AS depth, CASE WHEN depth > 0 THEN site END AS site,
        CASE WHEN depth > 1 THEN primary_section END AS primary_section,
        CASE WHEN depth > 2 THEN canonical_url END AS canonical_url, count(*) AS n_rows,
        coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM (SELECT *, unnest(range(4)) AS depth FROM placed)
    GROUP BY 1, 2, 3, 4
)
SELECT *, row_number() OVER ranked AS rank,
    CASE WHEN depth > 0 THEN impressions / nullif(sum(impressions) OVER siblings, 0) END AS share,
    CASE WHEN depth > 0 THEN sum(impressions) OVER ranked / nullif(sum(impressions) OVER siblings, 0) END
        AS running_share
FROM nodes
WINDOW siblings AS (PARTITION BY depth, if(depth > 1, site, NULL), if(depth > 2, primary_section, NULL)),
    ranked AS (
        siblings ORDER BY impressions DESC, site NULLS FIRST, primary_section NULLS FIRST, canonical_url NULLS FIRST)
