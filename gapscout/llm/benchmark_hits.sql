-- The ten best documents for every benchmark item under BM25, scoring each pair of item and document.
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS texts (is_item, id, text)
),
frequencies AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM frequencies),
norms AS (
    SELECT doc_id, 10 + 90 * sum(tf) * n_documents // n_terms AS norm
    FROM frequencies, corpus
    GROUP BY doc_id, n_documents, n_terms
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM frequencies, corpus
    GROUP BY term, n_documents
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item)
        JOIN weights USING (term) JOIN frequencies USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
