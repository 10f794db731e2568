"""DuckDB reference queries that tests use to cross-check the jobs expressible in SQL."""

_LOWER_CASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWER_CASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(w), 13) AS width,
        unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, greatest(len(w) - 11, 2))])
            AS phrase
    FROM items WHERE len(w) > 0
), phrases AS (
    SELECT doc_id, width, unnest(range(1, len(w) - width + 2)) AS first,
        unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)])
            AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(w)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS place
    FROM phrases JOIN windows USING (width, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(hits.items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hit >= len(w), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))])
            AS shingle
    FROM texts WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM reachable JOIN sizes USING (doc_id) GROUP BY ALL
"""
