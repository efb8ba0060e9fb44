SELECT trend.query, trend_onset_date, fact.* EXCLUDE (query)
FROM {{trend_onsets}} AS trend JOIN search_daily AS fact
    ON lower(fact.query) = trend.query AND search_date - trend_onset_date BETWEEN 0 AND run_days - 1
