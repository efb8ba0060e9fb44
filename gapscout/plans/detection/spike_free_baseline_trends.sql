-- Walks along each search's dates. "calm" holds its last 14 impressions, with null for a spike day.
WITH RECURSIVE days AS (
    SELECT * FROM {{dense_series}} QUALIFY max(impressions) OVER (PARTITION BY query) >= 50
),
walk AS (
    SELECT query, date_no, search_date, impressions, false AS spikes, NULL::DOUBLE AS ratio, [impressions] AS calm
    FROM days
    WHERE date_no = 1
    UNION ALL
    SELECT query, date_no, search_date, impressions, spikes, ratio,
        list_prepend(CASE WHEN NOT spikes THEN impressions END, calm)[1:14]
    FROM (
        SELECT days.query, days.date_no, days.search_date, days.impressions, calm,
            days.impressions / list_avg(calm) AS ratio,
            list_count(calm) >= 3 AND list_sum(calm) > 0 AND days.impressions >= 50
                AND days.impressions * list_count(calm) >= 3 * list_sum(calm) AS spikes
        FROM walk JOIN days ON days.query = walk.query AND days.date_no = walk.date_no + 1
    )
),
runs AS (
    SELECT *, search_date - (row_number() OVER (PARTITION BY query ORDER BY search_date))::INTEGER AS run
    FROM walk
    WHERE spikes
)
SELECT query, min(search_date) AS trend_onset_date, count(*)::INTEGER AS run_days,
    max(impressions) AS peak_impressions, max(ratio) AS spike_ratio
FROM runs
GROUP BY query, run
HAVING count(*) >= 2
