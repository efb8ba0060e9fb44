SELECT calculated_at::DATE AS run_date,
    count(*) FILTER (part = 'table') AS n_rows,
    count(*) FILTER (part = 'best') AS n_best_match,
    count(*) FILTER (part = 'open') AS n_not_covered
FROM (
    SELECT calculated_at, 'table' AS part FROM {{dated_results}}
    UNION ALL SELECT calculated_at, 'best' FROM {{best_match_view}}
    UNION ALL SELECT calculated_at, 'open' FROM {{not_covered_view}}
)
GROUP BY ALL
