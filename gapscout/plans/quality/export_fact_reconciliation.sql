WITH exported AS (
    SELECT query, sum(impressions)::BIGINT AS export_impressions
    FROM {{export_queries_parse}}
    WHERE status IN ('ok', 'brand')
    GROUP BY 1
),
stored AS (
    SELECT {{normalized_text}} AS query, coalesce(sum(impressions), 0)::BIGINT AS fact_impressions
    FROM (SELECT query AS text, impressions FROM search_daily SEMI JOIN {{chart_dates}} USING (search_date))
    GROUP BY 1
)
SELECT query, export_impressions, fact_impressions,
    CASE WHEN fact_impressions IS NULL THEN 'export_only' WHEN export_impressions IS NULL THEN 'facts_only'
        WHEN export_impressions = fact_impressions THEN 'equal' ELSE 'differs' END AS status
FROM exported FULL JOIN stored USING (query)
WHERE query <> ''
