WITH checked AS (
    SELECT run_date, result AS whole_row, gap_status, result.gap_hours AS stored_hours,
        (epoch_us(publish_date) - epoch_us(trend_onset_date::TIMESTAMP)) / 3600000000 AS gap_hours,
        CASE WHEN gap_status <> 'no_coverage'
            THEN article_id IS NOT NULL AND publish_date IS NOT NULL AND result.gap_hours IS NOT NULL END AS complete
    FROM {{dated_results}} AS result
)
SELECT run_date, count(*) AS n_rows, count(*) - count(DISTINCT whole_row) AS n_surplus,
    count(*) FILTER (NOT complete) AS n_incomplete,
    count(*) FILTER (complete AND NOT abs(stored_hours - gap_hours) <= 0.051) AS n_wrong_gap,
    count(*) FILTER (complete AND gap_status <> {{status_of_gap_hours}}) AS n_wrong_status
FROM checked
GROUP BY 1
