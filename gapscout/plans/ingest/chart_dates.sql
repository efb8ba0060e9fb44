-- One row per chart line that has a valid date.
WITH lines AS (
    SELECT line_no, list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^",]*),', 1),
        lambda field: trim(field, '"')) AS fields
    FROM export_chart
),
header AS (SELECT * FROM lines ORDER BY line_no LIMIT 1),
texts AS (
    SELECT fields[(SELECT list_position(list_transform(fields, lambda text: {{normalized_text}}), 'date') FROM header)]
        AS text
    FROM lines ANTI JOIN header USING (line_no)
)
SELECT try_cast(text AS DATE) AS search_date
FROM texts
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d') AND search_date IS NOT NULL
