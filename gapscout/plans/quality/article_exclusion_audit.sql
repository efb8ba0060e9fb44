SELECT DISTINCT article_id,
    CASE WHEN published_status IS DISTINCT FROM 'PUBLISHED' THEN 'not_published'
        WHEN publish_date IS NULL THEN 'unreadable_date'
        WHEN publish_date < TIMESTAMP '${first_article_date}' THEN 'too_old'
        WHEN primary_section IS NULL THEN 'no_section'
        WHEN primary_section IN ('Obituaries', 'Games', 'Puzzles', 'Weather', 'Wires') THEN 'evergreen'
        ELSE 'no_headline' END AS reason,
    publish_date
FROM {{dated_articles}} ANTI JOIN {{articles_load}} USING (article_id)
