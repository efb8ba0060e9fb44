-- Every search on every observed date, with 0 where it is absent, and the sum of the 14 dates before.
WITH totals AS (SELECT * FROM {{query_day_totals}} WHERE impressions IS NOT NULL),
grid AS (
    SELECT query, unnest((SELECT list(DISTINCT search_date) FROM totals)) AS search_date
    FROM (SELECT DISTINCT query FROM totals)
),
summed AS (
    SELECT query, search_date, totals.impressions IS NOT NULL AS present,
        coalesce(totals.impressions, 0) AS impressions,
        coalesce(sum(totals.impressions) OVER prior, 0) AS prior_total, count(*) OVER prior AS prior_dates,
        row_number() OVER (PARTITION BY query ORDER BY search_date) AS date_no
    FROM grid LEFT JOIN totals USING (query, search_date)
    WINDOW prior AS (PARTITION BY query ORDER BY search_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN prior_dates >= 3 THEN prior_total / prior_dates END AS baseline,
    prior_dates >= 3 AND prior_total > 0 AND impressions >= 50 AND impressions * prior_dates >= 3 * prior_total
        AS spiking
FROM summed
