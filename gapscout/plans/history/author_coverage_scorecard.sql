WITH matches AS (
    SELECT *, gap_hours = min(gap_hours) OVER (PARTITION BY query, trend_onset_date) AS is_first
    FROM {{current_results}}
    WHERE gap_status <> 'no_coverage' AND article_id IS NOT NULL AND isfinite(gap_hours)
)
SELECT {{normalized_text}} AS author, count(DISTINCT article_id) AS n_articles,
    count(DISTINCT (query, trend_onset_date)) AS n_trends,
    count(DISTINCT (query, trend_onset_date)) FILTER (is_first) AS n_first
FROM (SELECT *, unnest(string_split(author_bylines, ',')) AS text FROM matches)
WHERE author <> ''
GROUP BY 1
