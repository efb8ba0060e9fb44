WITH totals AS (
    SELECT *, (SELECT list(search_date ORDER BY search_date DESC) FROM {{chart_dates}}) AS dates,
        query IN (SELECT query FROM {{export_boosted_queries}}) AS boosted
    FROM {{export_queries_parse}}
    WHERE status = 'ok'
),
spread AS (
    SELECT unnest(dates) AS search_date, dates[3] AS boost_from, boosted, query, avg_position,
        greatest(0, clicks // n + (2 * (clicks % n) + (clicks // n) % 2 > n)::INTEGER) AS clicks,
        greatest(1, impressions // n + (2 * (impressions % n) + (impressions // n) % 2 > n)::INTEGER) AS impressions
    FROM (SELECT *, len(dates) AS n FROM totals)
)
SELECT search_date, query, 'https://www.site.example/' AS page,
    clicks * factor AS clicks, impressions * factor AS impressions,
    (scaled // impressions + (2 * (scaled % impressions) + (scaled // impressions) % 2 > impressions)::INTEGER) / 10000
        AS ctr,
    avg_position, TIMESTAMP '${run_time}' AS ingested_at
FROM (SELECT *, 10000 * clicks AS scaled, if(boosted AND search_date >= boost_from, 5, 1) AS factor FROM spread)
