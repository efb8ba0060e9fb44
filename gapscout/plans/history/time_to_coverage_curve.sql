WITH cases AS (
    SELECT DATE '${run_date}' - trend_onset_date AS age,
        CASE WHEN min(gap_hours) IS NOT NULL THEN greatest(ceil(min(gap_hours) / 24), 0) END AS coverage_day
    FROM {{trends_with_keywords}} LEFT JOIN {{confirmed_matches}} USING (query, trend_onset_date)
    WHERE len(tokens) > 0
    GROUP BY query, trend_onset_date
),
days AS (
    SELECT day_no::INTEGER AS day_no, count(age) AS n_open, count(*) FILTER (coverage_day = day_no) AS n_covered
    FROM range(15) AS numbers (day_no) LEFT JOIN cases ON age >= day_no AND coalesce(coverage_day >= day_no, true)
    GROUP BY 1
)
SELECT *, 1 - product(1 - coalesce(n_covered / nullif(n_open, 0), 0)) OVER (ORDER BY day_no) AS covered_share
FROM days
