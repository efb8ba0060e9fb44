-- DuckDB's levenshtein counts bytes, so the edits are spelled out by code point.
WITH totals AS (
    SELECT query, coalesce(sum(impressions), 0)::BIGINT AS impressions FROM {{query_day_totals}} GROUP BY 1
),
trending AS (SELECT DISTINCT query FROM {{trend_onsets}}),
shortened AS (
    SELECT query, place, substring(query, 1, place - 1) || substring(query, place + 1) AS rest
    FROM (SELECT query, unnest(range(1, length(query) + 1)) AS place FROM totals)
),
pairs AS (
    SELECT one.query, other.query AS variant_query FROM shortened AS one JOIN shortened AS other USING (place, rest)
    UNION SELECT query, rest FROM shortened
    UNION SELECT rest, query FROM shortened
)
SELECT pairs.query, variant_query, impressions AS variant_impressions,
    variant_query IN (FROM trending) AS variant_trends
FROM pairs JOIN totals ON totals.query = variant_query
WHERE pairs.query <> variant_query AND pairs.query IN (FROM trending)
