SELECT line_no, query, impressions
FROM {{export_queries_parse}}
WHERE status = 'ok'
ORDER BY impressions DESC, line_no
LIMIT 30
