SELECT * EXCLUDE (run_date) FROM {{dated_results}} WHERE run_date <> DATE '${run_date}'
