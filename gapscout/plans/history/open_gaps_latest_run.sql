WITH results AS (SELECT *, run_date = max(run_date) OVER () AS is_latest FROM {{dated_results}}),
gaps AS (
    SELECT query, trend_onset_date, max(peak_impressions) FILTER (is_latest) AS peak_impressions,
        (DATE '${run_date}' - trend_onset_date) * 24 + hour(TIMESTAMP '${run_time}') AS hours_since_onset,
        min(run_date) FILTER (gap_status = 'no_coverage') AS first_flagged_date,
        (count(DISTINCT run_date) FILTER (gap_status = 'no_coverage'))::INTEGER AS n_runs_flagged
    FROM results
    WHERE trend_onset_date >= DATE '${first_open_gap_date}'
    GROUP BY 1, 2
    HAVING bool_and(gap_status = 'no_coverage') FILTER (is_latest)
)
SELECT *, row_number() OVER (ORDER BY trend_onset_date DESC, peak_impressions DESC, query) AS desk_rank FROM gaps
