-- The rows of each trend's own latest run.
SELECT * FROM {{dated_results}} QUALIFY run_date = max(run_date) OVER (PARTITION BY query, trend_onset_date)
