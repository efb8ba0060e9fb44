WITH trends AS {{trend_onsets}}
SELECT (SELECT count(*) FROM {{query_day_totals}}) AS n_query_days,
    (SELECT count(*) FROM {{articles_load}}) AS n_articles,
    (SELECT count(*) FROM trends) AS n_trends,
    (SELECT count(DISTINCT query) FROM trends) AS n_trending_queries,
    (SELECT count(*) FROM {{confirmed_matches}} JOIN {{articles_load}} USING (article_id)) AS n_matched_rows,
    (SELECT count(*) FROM {{uncovered_trends}}) AS n_uncovered,
    (SELECT count(DISTINCT (query, trend_onset_date)) FROM {{judged_candidates}} WHERE decided_by = 'fallback')
        AS n_fallback_trends
