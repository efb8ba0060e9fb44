WITH documents AS (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document FROM api_responses
),
listed AS (
    SELECT *, json_extract(document, '$.rows[*]') AS elements FROM documents
),
judged AS (
    SELECT *, coalesce(json_type(document) = 'OBJECT'
        AND coalesce(json_type(document, '$.rows'), 'NULL') IN ('NULL', 'ARRAY')
        AND len(elements) = len(list_filter(elements, lambda element:
            json_type(element, '$.keys[0]') = 'VARCHAR' AND json_type(element, '$.keys[1]') = 'VARCHAR'
            AND list_bool_and(list_transform(
                json_extract(element, ['$.clicks', '$.impressions', '$.ctr', '$.position']),
                lambda metric: coalesce(json_type(metric), 'NULL') = 'NULL' OR (
                    json_type(metric) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(metric AS BIGINT) IS NOT NULL)
            )))), false) AS readable
    FROM listed
)
SELECT * EXCLUDE (document, elements), CASE WHEN readable THEN elements ELSE [] END AS elements FROM judged
