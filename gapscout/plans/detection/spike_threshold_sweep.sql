WITH grid AS (
    SELECT *, unnest([1, 2, 3]) AS min_days
    FROM (SELECT *, unnest([25, 50, 100]) AS min_impressions FROM (SELECT unnest([2, 3, 5]) AS min_ratio))
),
spikes AS (
    SELECT grid.*, query, search_date - (row_number() OVER (
        PARTITION BY min_ratio, min_impressions, min_days, query ORDER BY search_date))::INTEGER AS run
    FROM {{dense_series}} JOIN grid
        ON impressions >= min_impressions AND impressions * prior_dates >= min_ratio * prior_total
    WHERE baseline > 0
),
runs AS (SELECT *, count(*) AS run_days FROM spikes GROUP BY ALL HAVING count(*) >= min_days)
SELECT min_ratio, min_impressions, min_days, count(query) AS n_trends, count(DISTINCT query) AS n_queries,
    coalesce(sum(run_days), 0)::BIGINT AS n_trend_days
FROM grid LEFT JOIN runs USING (min_ratio, min_impressions, min_days)
GROUP BY ALL
