WITH series AS (
    SELECT lower(regexp_extract(page, '://([^/?#]*)', 1)) AS scope, lower(query) AS term, search_date,
        sum(impressions) AS impressions
    FROM search_daily
    WHERE search_date >= DATE '${first_fact_date}' AND impressions IS NOT NULL AND scope <> ''
    GROUP BY 1, 2, 3
),
calendar AS (SELECT DISTINCT scope, search_date FROM series)
SELECT scope AS site, term AS query, * EXCLUDE (scope, term) FROM {{trends_of_series}}
