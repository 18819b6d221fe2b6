"""Brute-force DuckDB reference queries for the jobs in ``queries`` that can be expressed in SQL."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Requires a ``links (a, b)`` relation that contains every edge in both directions.
_COMPONENTS_CTE = """
reach (id, other) AS (
    SELECT a, b FROM links UNION SELECT id, b FROM reach JOIN links ON a = other
),
components AS (SELECT id, min(other) AS root FROM reach GROUP BY id)
"""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(found) AS n_words, unnest(found) AS word, unnest(range(len(found))) AS place
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '{_WORD_PATTERN}') AS found FROM documents)
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text,
                                      lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n_words
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
members AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM members x JOIN members y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(sizes.size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM (SELECT doc_id FROM documents)
LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
pairs AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b, x.v AS u, y.v
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
),
links AS (
    SELECT a, b FROM pairs
    WHERE a <> b AND CASE WHEN len(u) = len(v) THEN list_cosine_similarity(u, v) END >= 0.93
),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, vec_id = coalesce(root, vec_id) AS kept
FROM (SELECT vec_id FROM embeddings) LEFT JOIN components ON id = vec_id
"""
