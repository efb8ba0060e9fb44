WITH trends AS (
    SELECT trend_onset_date, bool_or(gap_status <> 'no_coverage') AS covered,
        bool_or(gap_status <> 'no_coverage' AND gap_hours <= 24) AS timely, max(peak_impressions) AS peak
    FROM {{current_results}}
    GROUP BY query, trend_onset_date
)
SELECT date_trunc('week', trend_onset_date)::DATE AS week_start, count(*) AS n_trends,
    count(*) FILTER (covered) AS n_covered, count(*) FILTER (timely) AS n_timely,
    n_covered / n_trends AS coverage_rate,
    coalesce(sum(peak) FILTER (NOT covered), 0)::BIGINT AS missed_peak_impressions
FROM trends
GROUP BY 1
