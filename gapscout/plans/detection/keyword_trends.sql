WITH totals AS (SELECT * FROM {{query_day_totals}} WHERE impressions IS NOT NULL),
shares AS (SELECT * FROM totals JOIN {{query_tokens}} USING (query)),
series AS (SELECT 0 AS scope, token AS term, search_date, sum(impressions) AS impressions FROM shares GROUP BY 2, 3),
calendar AS (SELECT DISTINCT 0 AS scope, search_date FROM totals)
SELECT token, trend_onset_date, run_days, peak_impressions, spike_ratio, count(DISTINCT query) AS n_queries
FROM {{trends_of_series}} JOIN shares ON token = term
WHERE search_date - trend_onset_date BETWEEN 0 AND run_days - 1 AND impressions > 0
GROUP BY ALL
