SELECT * FROM {{api_backfill_load}} WHERE search_date = DATE '${last_load_date}'
