"""Reference implementations of some corpus queries, as plain DuckDB SQL over views named after the tables.

These statements favour clear correctness over performance. The tests check the query results against them.
"""

_LOWER_ASCII_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_ASCII_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT row_number() OVER () AS text_no, doc_id, item_id,
        regexp_extract_all({_LOWER_ASCII_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, len(words) AS n_words
    FROM texts
), words AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT item_id, word, run FROM runs WHERE doc_id IS NULL AND len(run) = least(n_words, 13)
), hits AS (
    SELECT doc_id, windows.item_id::VARCHAR AS item, unnest(range(place, place + len(windows.run))) AS hit
    FROM runs JOIN windows USING (word)
    WHERE doc_id IS NOT NULL AND runs.run[:len(windows.run)] = windows.run
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
"""
