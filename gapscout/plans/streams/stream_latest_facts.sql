SELECT DISTINCT ON (search_date, query, page) * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at)
FROM search_daily
ORDER BY ingested_at DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST, ctr DESC NULLS LAST,
    avg_position DESC NULLS LAST
