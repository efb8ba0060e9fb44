WITH matches AS (
    SELECT DISTINCT query, trend_onset_date, article_id, canonical_url
    FROM gap_history
    WHERE gap_status <> 'no_coverage' AND article_id IS NOT NULL
),
shown AS (
    SELECT lower(query) AS query, regexp_extract(page, '^[^?#]*') AS canonical_url, search_date,
        coalesce(sum(clicks), 0)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
    FROM search_daily
    GROUP BY 1, 2, 3
    HAVING sum(impressions) > 0
)
SELECT matches.*, (search_date - trend_onset_date)::INTEGER AS days_after_onset, clicks, impressions
FROM matches
    LEFT JOIN shown
        ON shown.query = matches.query AND shown.canonical_url = matches.canonical_url
            AND search_date BETWEEN trend_onset_date - 7 AND trend_onset_date + 7
QUALIFY row_number() OVER (
    PARTITION BY matches.query, trend_onset_date, article_id, matches.canonical_url
    ORDER BY abs(days_after_onset), search_date) = 1
