WITH backfilled AS MATERIALIZED {{api_backfill_load}}
SELECT * FROM (
    WITH search_daily AS (SELECT * FROM backfilled)
    SELECT * FROM {{daily_gap_run}}
)
WHERE calculated_at::DATE = DATE '${run_date}'
