WITH series AS (
    SELECT 0 AS scope, query AS term, search_date, impressions
    FROM {{query_day_totals}}
    WHERE impressions IS NOT NULL
),
calendar AS (SELECT DISTINCT scope, search_date FROM series)
SELECT term AS query, * EXCLUDE (scope, term) FROM {{trends_of_series}}
