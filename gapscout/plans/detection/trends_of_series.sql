-- The trends in series(scope, term, search_date, impressions), given calendar(scope, search_date).
WITH numbered AS (
    SELECT * FROM series JOIN (
        SELECT *, row_number() OVER (PARTITION BY scope ORDER BY search_date) - 1 AS date_no FROM calendar
    ) USING (scope, search_date)
),
spikes AS (
    SELECT day.scope, day.term, day.search_date, day.impressions, sum(prior.impressions) AS prior_total,
        100 * day.impressions::HUGEINT * least(day.date_no, 14) AS scaled
    FROM numbered AS day JOIN numbered AS prior
        ON prior.scope = day.scope AND prior.term = day.term AND day.date_no - prior.date_no BETWEEN 1 AND 14
    WHERE day.impressions >= 50 AND day.date_no >= 3
    GROUP BY day.scope, day.term, day.search_date, day.impressions, day.date_no
    HAVING prior_total > 0 AND scaled >= 300 * prior_total
),
runs AS (
    SELECT *, search_date - (row_number() OVER (PARTITION BY scope, term ORDER BY search_date))::INTEGER AS run,
        scaled // prior_total
            + (2 * (scaled % prior_total) + (scaled // prior_total) % 2 > prior_total)::INTEGER AS hundredths
    FROM spikes
)
SELECT scope, term, min(search_date) AS trend_onset_date, count(*)::INTEGER AS run_days,
    max(impressions)::BIGINT AS peak_impressions, max(hundredths) / 100 AS spike_ratio
FROM runs
GROUP BY scope, term, run
HAVING count(*) >= 2
