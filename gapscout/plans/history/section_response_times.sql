WITH responses AS (
    SELECT primary_section, min(gap_hours) AS hours
    FROM {{current_results}}
    WHERE gap_status <> 'no_coverage' AND primary_section IS NOT NULL AND isfinite(gap_hours)
    GROUP BY primary_section, query, trend_onset_date
)
SELECT primary_section, count(*) AS n_trends, count(*) FILTER (hours <= 24) AS n_by_24h, avg(hours) AS mean_hours,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
    list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM responses
GROUP BY 1
