-- The stored results with their instants in UTC, and the date of their run.
SELECT * REPLACE (
        make_timestamp(epoch_us(publish_date)) AS publish_date,
        make_timestamp(epoch_us(calculated_at)) AS calculated_at),
    make_timestamp(epoch_us(calculated_at))::DATE AS run_date
FROM gap_history
