SELECT query, trend_onset_date, spike_ratio, peak_impressions,
    (DATE '${run_date}' - trend_onset_date) * 24 + hour(TIMESTAMP '${run_time}') AS hours_since_onset, calculated_at
FROM {{dated_results}}
WHERE gap_status = 'no_coverage' AND trend_onset_date >= DATE '${first_open_gap_date}'
