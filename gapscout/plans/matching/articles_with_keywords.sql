SELECT * EXCLUDE (text), {{keywords_of_text}} AS tokens
FROM (SELECT DISTINCT *, concat_ws(' ', headline, url_slug) AS text FROM {{articles_load}})
