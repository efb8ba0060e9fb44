WITH weekly AS (
    SELECT date_trunc('week', search_date)::DATE AS week_start, {{normalized_text}} AS query,
        sum(impressions)::BIGINT AS est_impressions
    FROM (SELECT * RENAME (query AS text) FROM search_daily WHERE impressions > 0)
    GROUP BY 1, 2
)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY est_impressions DESC, query))::INTEGER
    AS query_rank, query, est_impressions
FROM weekly
WHERE query NOT IN (FROM brand_terms)
QUALIFY query_rank <= 30
