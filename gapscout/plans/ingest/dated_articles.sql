SELECT * EXCLUDE (part),
    try_cast(part.day || ' ' || coalesce(nullif(part.minute, ''), '00:00') || ':'
        || coalesce(nullif(part.second, ''), '00')[1:9] AS TIMESTAMP)
    - CASE WHEN part.zone IN ('', 'Z') THEN INTERVAL 0 MINUTE ELSE (part.zone[1] || '1')::INTEGER
        * to_minutes(part.zone[2:3]::INTEGER * 60 + part.zone[5:6]::INTEGER) END AS publish_date
FROM (
    SELECT *, regexp_extract(display_date,
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(?::([0-5]\d(?:\.\d+)?))?'
            || '(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$',
        ['day', 'minute', 'second', 'zone']) AS part
    FROM cms_articles
)
