"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        list_inner_product(q.components, c.components)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_LOWER_CASE = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
        regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size,
        unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0
), places AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS position
        FROM places JOIN windows USING (size, phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM members x JOIN members y USING (shingle)
    GROUP BY a, b, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON reached = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""
