SELECT search_date, count(query) AS n_rows,
    count(query) - count(DISTINCT (query, page)) FILTER (query IS NOT NULL) AS n_surplus,
    count(query) FILTER (clicks IS NULL OR impressions IS NULL) AS n_null,
    count(query) FILTER (clicks < 0 OR impressions < 0 OR clicks > impressions) AS n_impossible,
    count(query) FILTER (make_timestamp(epoch_us(ingested_at))::DATE > search_date + 3) AS n_late,
    count(impressions) > 0 AS observed
FROM search_daily
    FULL JOIN (SELECT DATE '${first_load_date}' + range::INTEGER AS search_date FROM range(90)) USING (search_date)
GROUP BY 1
