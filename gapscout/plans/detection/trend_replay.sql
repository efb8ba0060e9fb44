WITH per_run AS (
    SELECT *, unnest(range(TIMESTAMP '${run_time}' - INTERVAL 13 DAY, TIMESTAMP '${run_date}' + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS run_time
    FROM search_daily
    WHERE impressions IS NOT NULL
),
series AS (
    SELECT run_time::DATE AS scope, lower(query) AS term, search_date, sum(impressions) AS impressions
    FROM per_run
    WHERE search_date >= run_time::DATE - 93
        AND coalesce(epoch_us(ingested_at), epoch_us((search_date + 3)::TIMESTAMP)) <= epoch_us(run_time)
    GROUP BY 1, 2, 3
),
calendar AS (SELECT DISTINCT scope, search_date FROM series)
SELECT term AS query, trend_onset_date, min(scope) AS first_run_date, max(scope) AS last_run_date,
    count(*)::INTEGER AS n_runs, arg_min(peak_impressions, scope) AS first_peak,
    arg_max(peak_impressions, scope) AS last_peak
FROM {{trends_of_series}}
GROUP BY 1, 2
