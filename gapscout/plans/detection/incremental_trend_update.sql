WITH seen AS (
    SELECT 'old' AS scope, * FROM search_daily
    WHERE ingested_at IS NULL OR epoch_us(ingested_at) < epoch_us(TIMESTAMP '${last_load_date}')
    UNION ALL
    SELECT 'new', * FROM search_daily
),
series AS (
    SELECT scope, lower(query) AS term, search_date, sum(impressions) AS impressions
    FROM seen
    WHERE search_date >= DATE '${first_fact_date}' AND impressions IS NOT NULL
    GROUP BY 1, 2, 3
),
calendar AS (SELECT DISTINCT scope, search_date FROM series)
SELECT term AS query, trend_onset_date, arg_min(run_days, scope) AS run_days,
    arg_min(peak_impressions, scope) AS peak_impressions, arg_min(spike_ratio, scope) AS spike_ratio,
    CASE WHEN max(scope) = 'new' THEN 'inserted'
        WHEN min(scope) = 'old' THEN 'deleted'
        WHEN count(DISTINCT (run_days, peak_impressions, spike_ratio)) > 1 THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM {{trends_of_series}}
GROUP BY 1, 2
