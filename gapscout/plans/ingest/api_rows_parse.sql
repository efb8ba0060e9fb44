SELECT response_id, start_row + place - 1 AS row_no, search_date, make_timestamp(epoch_us(pulled_at)) AS pulled_at,
    element ->> '$.keys[0]' AS query, element ->> '$.keys[1]' AS page,
    coalesce(trunc((element ->> '$.clicks')::DECIMAL(38, 18)), 0)::BIGINT AS clicks,
    coalesce(trunc((element ->> '$.impressions')::DECIMAL(38, 18)), 0)::BIGINT AS impressions,
    coalesce((element ->> '$.ctr')::DOUBLE, 0) AS ctr, coalesce((element ->> '$.position')::DOUBLE, 0) AS avg_position
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM {{parsed_responses}}
)
