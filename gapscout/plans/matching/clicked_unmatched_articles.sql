WITH clicked AS (
    SELECT query, trend_onset_date, article_id, sum(clicks)::BIGINT AS clicks,
        CASE WHEN publish_date BETWEEN (trend_onset_date - 7)::TIMESTAMP AND (trend_onset_date + 14)::TIMESTAMP
            THEN 'low_overlap' ELSE 'outside_window' END AS miss_reason
    FROM {{facts_of_trends}} JOIN (SELECT DISTINCT * FROM {{articles_load}})
        ON canonical_url = regexp_extract(page, '^[^?#]*')
    GROUP BY ALL
)
SELECT * FROM clicked ANTI JOIN {{match_candidates}} USING (query, trend_onset_date, article_id) WHERE clicks > 0
