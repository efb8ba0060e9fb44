SELECT query, article_id, coalesce(verdict, 'never_asked') AS reason, coalesce(n_answers, 0) AS n_answers,
    max(peak_impressions) AS peak_impressions, max(trend_onset_date) AS latest_onset_date
FROM {{match_candidates}}
    JOIN {{trend_onsets}} USING (query, trend_onset_date)
    LEFT JOIN {{latest_verdicts}} USING (query, article_id)
WHERE verdict IS NULL OR verdict = 'failed'
GROUP BY ALL
