WITH trends AS {{trend_onsets}}
SELECT query, search_date, impressions,
    (SELECT max(fact.search_date) FROM search_daily AS fact
     WHERE lower(fact.query) = day.query AND fact.search_date < day.search_date AND fact.impressions > 0)
        AS last_seen_date,
    EXISTS (FROM trends WHERE trends.query = day.query AND trend_onset_date = day.search_date + 1) AS trend_followed
FROM {{rolling_baseline}} AS day
WHERE baseline = 0 AND impressions >= 50
