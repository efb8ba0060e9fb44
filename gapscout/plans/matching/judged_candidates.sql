SELECT candidate.*, verdict,
    CASE WHEN count(verdict) OVER trend = 0 OR bool_or(verdict = 'failed') OVER trend
        THEN 'fallback' ELSE 'model' END AS decided_by
FROM {{match_candidates}} AS candidate LEFT JOIN {{latest_verdicts}} USING (query, article_id)
WINDOW trend AS (PARTITION BY query, trend_onset_date)
