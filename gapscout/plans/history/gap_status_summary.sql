SELECT run_date, gap_status, count(*) AS n_rows, count(DISTINCT (query, trend_onset_date)) AS n_trends,
    count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS row_share
FROM {{dated_results}}
GROUP BY 1, 2
