SELECT search_date, lower(query) AS query, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    count(*) AS n_rows
FROM search_daily
GROUP BY 1, 2
