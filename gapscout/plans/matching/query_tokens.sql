SELECT text AS query, unnest({{keywords_of_text}}) AS token
FROM (SELECT DISTINCT lower(query) AS text FROM search_daily)
