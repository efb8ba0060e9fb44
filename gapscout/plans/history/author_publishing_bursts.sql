WITH credits AS (
    SELECT DISTINCT {{normalized_text}} AS author, article_id, publish_date, primary_section
    FROM (SELECT *, unnest(string_split(author_bylines, ',')) AS text FROM {{articles_load}})
    WHERE author <> ''
),
openings AS (
    SELECT DISTINCT author, publish_date AS burst_start
    FROM credits
    QUALIFY coalesce(
        publish_date - lag(publish_date) OVER (PARTITION BY author ORDER BY publish_date) > INTERVAL 6 HOUR, true)
)
SELECT credits.author, burst_start, max(publish_date) AS burst_end, count(*) AS n_articles,
    count(DISTINCT primary_section) AS n_sections
FROM credits ASOF JOIN openings ON credits.author = openings.author AND publish_date >= burst_start
GROUP BY ALL
