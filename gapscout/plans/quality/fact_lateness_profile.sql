WITH watermarks AS (
    SELECT ingested_at,
        max(max(search_date)) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM search_daily
    WHERE ingested_at IS NOT NULL
    GROUP BY 1
),
classes AS (
    SELECT CASE WHEN ingested_at IS NOT NULL THEN greatest(newest - search_date, 0) END::INTEGER AS days_behind,
        count(*) AS n_rows, coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM search_daily LEFT JOIN watermarks USING (ingested_at)
    GROUP BY 1
)
SELECT *, coalesce(sum(n_rows) OVER later, 0)::BIGINT AS later_n_rows,
    coalesce(sum(clicks) OVER later, 0)::BIGINT AS later_clicks,
    coalesce(sum(impressions) OVER later, 0)::BIGINT AS later_impressions
FROM classes
WHERE days_behind IS NOT NULL
WINDOW later AS (ORDER BY days_behind ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
UNION ALL
SELECT *, NULL, NULL, NULL FROM classes WHERE days_behind IS NULL
