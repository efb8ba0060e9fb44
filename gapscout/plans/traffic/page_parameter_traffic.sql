WITH pieces AS (
    SELECT page, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT DISTINCT page, string_split(regexp_extract(page, '^[^?#]*\?([^#]*)', 1), '&') AS pieces
        FROM search_daily)
),
named AS (
    SELECT page, place, {{form_decoded_text}} AS param_name, regexp_extract(piece, '(?s)=(.*)', 1) AS raw_value
    FROM (SELECT *, split_part(piece, '=', 1) AS text FROM pieces)
    WHERE text <> ''
),
parameters AS (
    SELECT page, param_name, arg_max({{form_decoded_text}}, place) AS param_value
    FROM (SELECT *, raw_value AS text FROM named)
    GROUP BY 1, 2
)
SELECT param_name, param_value, count(*) AS n_rows, count(DISTINCT split_part(page, '?', 1)) AS n_pages,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions
FROM search_daily JOIN parameters USING (page)
GROUP BY ALL
