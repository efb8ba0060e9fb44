WITH days AS {{dense_series}},
runs AS (
    SELECT query, trend_onset_date, peak_impressions,
        min(search_date) FILTER (impressions = peak_impressions) AS peak_date,
        sum(impressions)::BIGINT AS run_impressions,
        sum(impressions) - count(*) * arg_min(baseline, search_date) AS excess_impressions
    FROM {{trend_onsets}} JOIN days USING (query)
    WHERE search_date - trend_onset_date BETWEEN 0 AND run_days - 1
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (peak_impressions),
    ((SELECT min(search_date) FROM days
      WHERE days.query = runs.query AND search_date > peak_date AND 2 * impressions <= peak_impressions)
        - peak_date)::INTEGER AS days_to_half,
    (trend_onset_date - lag(trend_onset_date) OVER (PARTITION BY query ORDER BY trend_onset_date))::INTEGER
        AS days_since_previous
FROM runs
