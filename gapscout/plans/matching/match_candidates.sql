SELECT *, {{status_of_gap_hours}} AS gap_status
FROM (
    SELECT query, trend_onset_date, article_id, {{jaccard_of_one_and_other}} AS match_score,
        (epoch_us(publish_date) - epoch_us(trend_onset_date::TIMESTAMP)) / 3600000000 AS gap_hours
    FROM {{trends_with_keywords}} AS one JOIN {{articles_with_keywords}} AS other
        ON publish_date BETWEEN (trend_onset_date - 7)::TIMESTAMP AND (trend_onset_date + 14)::TIMESTAMP
    WHERE list_has_any(one.tokens, other.tokens)
)
WHERE match_score >= 0.05
