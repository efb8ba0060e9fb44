WITH states AS (
    SELECT query, trend_onset_date, run_date, if(bool_or(gap_status <> 'no_coverage'), 'covered', 'uncovered') AS state
    FROM {{dated_results}}
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT run_date) FROM states)) AS run_date
    FROM (SELECT DISTINCT query, trend_onset_date FROM states)
)
SELECT query, trend_onset_date, run_date, lag(run_date) OVER runs AS previous_run_date,
    lag(coalesce(state, 'absent')) OVER runs AS old_state, coalesce(state, 'absent') AS new_state
FROM grid LEFT JOIN states USING (query, trend_onset_date, run_date)
WINDOW runs AS (PARTITION BY query, trend_onset_date ORDER BY run_date)
QUALIFY old_state <> new_state
