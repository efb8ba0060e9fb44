WITH RECURSIVE trends AS (
    SELECT *, row_number() OVER (ORDER BY trend_onset_date, query) AS id FROM {{trends_with_keywords}}
),
links AS (
    SELECT one.id, other.id AS neighbour
    FROM trends AS one JOIN trends AS other ON abs(one.trend_onset_date - other.trend_onset_date) <= 3
    WHERE {{jaccard_of_one_and_other}} >= 0.5
),
reach AS (
    SELECT id, id AS reached FROM trends
    UNION
    SELECT reach.id, neighbour FROM reach JOIN links ON links.id = reached
)
SELECT trend.query, trend.trend_onset_date, head.query AS story_query, head.trend_onset_date AS story_onset_date,
    count(*) OVER (PARTITION BY story) AS story_size,
    max(trend.peak_impressions) OVER (PARTITION BY story) AS story_peak
FROM (SELECT id, min(reached) AS story FROM reach GROUP BY 1)
    JOIN trends AS trend USING (id)
    JOIN trends AS head ON head.id = story
