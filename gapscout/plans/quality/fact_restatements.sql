WITH pulled AS {{stream_api_load}},
old_side AS (
    SELECT search_date, query, page, coalesce(sum(clicks), 0)::BIGINT AS old_clicks,
        coalesce(sum(impressions), 0)::BIGINT AS old_impressions
    FROM search_daily SEMI JOIN pulled USING (search_date)
    GROUP BY ALL
),
new_side AS (
    SELECT search_date, query, page, sum(clicks)::BIGINT AS new_clicks, sum(impressions)::BIGINT AS new_impressions
    FROM pulled SEMI JOIN search_daily USING (search_date)
    GROUP BY ALL
)
SELECT search_date, query, page,
    CASE WHEN old_clicks IS NULL THEN 'added' WHEN new_clicks IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    old_clicks, old_impressions, new_clicks, new_impressions
FROM old_side FULL JOIN new_side USING (search_date, query, page)
WHERE old_clicks IS DISTINCT FROM new_clicks OR old_impressions IS DISTINCT FROM new_impressions
