WITH pages AS (
    SELECT query, trend_onset_date, page, coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM {{facts_of_trends}}
    GROUP BY 1, 2, 3
)
SELECT query, trend_onset_date,
    (row_number() OVER (trend ORDER BY clicks DESC, impressions DESC, page))::INTEGER AS page_rank,
    page, clicks, impressions, impressions / sum(impressions) OVER trend AS impression_share
FROM pages
WINDOW trend AS (PARTITION BY query, trend_onset_date)
QUALIFY page_rank <= 3
