SELECT article_id, (search_date - publish_date::DATE)::INTEGER AS age_days, count(*) AS n_rows,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions
FROM (SELECT DISTINCT article_id, canonical_url, publish_date FROM {{articles_load}})
    JOIN search_daily ON regexp_extract(page, '^[^?#]*') = canonical_url
WHERE age_days BETWEEN 0 AND 14
GROUP BY 1, 2
