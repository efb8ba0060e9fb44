SELECT DISTINCT ON (query, trend_onset_date) * EXCLUDE (run_date)
FROM {{dated_results}}
WHERE gap_status <> 'no_coverage'
ORDER BY match_score DESC, gap_hours NULLS LAST, article_id NULLS LAST, calculated_at DESC,
    publish_date NULLS LAST, headline NULLS LAST, primary_section NULLS LAST, author_bylines NULLS LAST,
    canonical_url NULLS LAST, gap_status, spike_ratio, peak_impressions
