WITH trends AS {{trend_onsets}},
mix AS (
    SELECT search_date,
        CASE WHEN {{normalized_text}} IN (FROM brand_terms) THEN 'brand'
            WHEN EXISTS (FROM trends WHERE query = text AND search_date - trend_onset_date BETWEEN 0 AND run_days - 1)
                THEN 'trending'
            ELSE 'other' END AS segment,
        count(*) AS n_queries, coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM (SELECT * RENAME (query AS text) FROM {{query_day_totals}})
    GROUP BY 1, 2
)
SELECT *, impressions / nullif(sum(impressions) OVER (PARTITION BY search_date), 0) AS impression_share FROM mix
