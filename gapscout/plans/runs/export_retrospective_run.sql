WITH search_daily AS MATERIALIZED {{export_seed_load}}
SELECT * FROM {{keyword_gap_run}}
