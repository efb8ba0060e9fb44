SELECT article_id, coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions,
    count(DISTINCT lower(fact.query)) AS n_queries, min(search_date) AS first_seen_date,
    coalesce(sum(clicks) FILTER (trend_onset_date IS NOT NULL), 0)::BIGINT AS trend_clicks
FROM (SELECT DISTINCT article_id, canonical_url FROM {{articles_load}})
    LEFT JOIN search_daily AS fact ON regexp_extract(page, '^[^?#]*') = canonical_url
    LEFT JOIN {{trend_onsets}} AS trend
        ON trend.query = lower(fact.query)
            AND search_date >= trend_onset_date AND search_date < trend_onset_date + run_days
GROUP BY 1
