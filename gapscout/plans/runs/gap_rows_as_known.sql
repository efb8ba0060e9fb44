-- The result rows of a run, from what had been loaded, published and answered by its time.
WITH known_facts AS (
    SELECT * FROM search_daily
    WHERE coalesce(epoch_us(ingested_at), epoch_us((search_date + 3)::TIMESTAMP)) <= epoch_us(TIMESTAMP '${run_time}')
),
known_articles AS (
    SELECT * EXCLUDE (publish_date) FROM {{dated_articles}} WHERE publish_date <= TIMESTAMP '${run_time}'
),
known_answers AS (SELECT * FROM model_answers WHERE epoch_us(answered_at) <= epoch_us(TIMESTAMP '${run_time}'))
SELECT * FROM (
    WITH search_daily AS (FROM known_facts), cms_articles AS (FROM known_articles),
        model_answers AS (FROM known_answers), matches AS {{confirmed_matches}}
    SELECT * FROM {{gap_rows_of_matches}}
)
