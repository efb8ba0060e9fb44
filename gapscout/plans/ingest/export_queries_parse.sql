WITH shaped AS (
    SELECT line_no, line, '^' || repeat('("(?:[^"]|"")*"|[^",]*),', 5)[:-2] || '$' AS five_fields
    FROM export_queries
    WHERE line_no > (SELECT min(line_no) FROM export_queries)
),
split AS (
    SELECT line_no, regexp_matches(line, five_fields) AS well_formed, list_transform(list_transform(
        [regexp_extract(line, five_fields, 1), regexp_extract(line, five_fields, 2),
         regexp_extract(line, five_fields, 3), regexp_extract(line, five_fields, 5)],
        lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END),
        lambda text: {{normalized_text}}) AS fields
    FROM shaped
),
typed AS (
    SELECT line_no, fields[1] AS query, list_transform(fields[2:4], lambda field:
        CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
            AND abs(try_cast(field AS DOUBLE)) < 2 ** 63 THEN try_cast(field AS DOUBLE) ELSE 0 END) AS numbers
    FROM split
    WHERE well_formed
)
SELECT line_no, query, trunc(numbers[1])::BIGINT AS clicks, trunc(numbers[2])::BIGINT AS impressions,
    numbers[3] AS avg_position,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN query = '' THEN 'blank'
        WHEN query IN (FROM brand_terms) THEN 'brand' ELSE 'ok' END AS status
FROM split LEFT JOIN typed USING (line_no)
