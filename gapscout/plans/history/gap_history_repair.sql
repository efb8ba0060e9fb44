WITH stored AS {{dated_results}},
articles AS (
    SELECT DISTINCT article_id, headline, primary_section, author_bylines, canonical_url, publish_date
    FROM {{dated_articles}}
    WHERE published_status = 'PUBLISHED' AND headline IS NOT NULL
        -- The evergreen sections.
        AND primary_section NOT IN ('Obituaries', 'Games', 'Puzzles', 'Weather', 'Wires')
),
timed AS (
    SELECT query, trend_onset_date, spike_ratio, peak_impressions, calculated_at, match_score, articles.*,
        epoch_us(articles.publish_date) - epoch_us(trend_onset_date::TIMESTAMP) AS micros
    FROM stored JOIN articles USING (article_id)
    WHERE gap_status <> 'no_coverage'
        AND articles.publish_date BETWEEN (trend_onset_date - 7)::TIMESTAMP AND (trend_onset_date + 14)::TIMESTAMP
),
kept AS (SELECT *, {{status_of_gap_hours}} AS gap_status FROM (SELECT *, micros / 3600000000 AS gap_hours FROM timed))
SELECT query, trend_onset_date, spike_ratio, peak_impressions, article_id, headline, primary_section, author_bylines,
    canonical_url, publish_date, round_even(micros / 360000000, 0) / 10 AS gap_hours,
    coalesce(match_score, 0) AS match_score, coalesce(gap_status, 'no_coverage') AS gap_status, calculated_at
FROM (SELECT DISTINCT query, trend_onset_date, spike_ratio, peak_impressions, calculated_at FROM stored)
    LEFT JOIN kept USING (query, trend_onset_date, spike_ratio, peak_impressions, calculated_at)
