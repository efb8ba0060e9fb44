SELECT article_id, headline, dek, url_slug, publish_date, primary_section, author_bylines, canonical_url
FROM {{dated_articles}}
WHERE published_status = 'PUBLISHED' AND headline IS NOT NULL AND publish_date >= TIMESTAMP '${first_article_date}'
    -- The evergreen sections.
    AND primary_section NOT IN ('Obituaries', 'Games', 'Puzzles', 'Weather', 'Wires')
