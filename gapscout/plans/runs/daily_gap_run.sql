WITH matches AS {{confirmed_matches}}
SELECT * FROM {{gap_rows_of_matches}}
UNION ALL
SELECT * FROM {{clear_then_gap_run}}
