SELECT query, trend_onset_date, article_id, concat_ws(chr(10),
    '${publication} is a news publication based in ${location}. A reader searched for "' || query
        || '". Did ${publication} publish an article specifically about this topic?',
    'Headline: "' || headline || '"',
    'Section: ' || primary_section,
    'Answer yes or no.') AS prompt
FROM {{match_candidates}} JOIN (SELECT DISTINCT * FROM {{articles_load}}) USING (article_id)
