SELECT search_date, lower(query) AS query, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
FROM search_daily
WHERE search_date >= DATE '${first_fact_date}'
GROUP BY 1, 2
