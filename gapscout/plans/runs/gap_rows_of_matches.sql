-- The result rows of today's run, given its "matches".
WITH covered AS (
    SELECT matches.*, article.* EXCLUDE (article_id),
        epoch_us(publish_date) - epoch_us(trend_onset_date::TIMESTAMP) AS micros
    FROM matches JOIN {{articles_load}} AS article USING (article_id)
)
SELECT query, trend_onset_date, spike_ratio, peak_impressions, article_id, headline, primary_section, author_bylines,
    canonical_url, publish_date, round_even(micros / 360000000, 0) / 10 AS gap_hours,
    coalesce(round_even(round(match_score * 1000, 9), 0) / 1000, 0) AS match_score,
    coalesce(gap_status, 'no_coverage') AS gap_status, TIMESTAMP '${run_time}' AS calculated_at
FROM {{trends_with_keywords}} LEFT JOIN covered USING (query, trend_onset_date)
WHERE len(tokens) > 0
