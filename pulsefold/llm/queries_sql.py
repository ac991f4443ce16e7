"""Brute-force DuckDB SQL reference implementations of the exact deduplication queries."""

# Texts are hex-encoded, two characters per byte.
SUFFIX_DEDUP_SQL = """
WITH texts AS (SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents),
placed AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts),
strings AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS string
    FROM placed),
judged AS (
    SELECT doc_id, place, byte, length(string) = 100 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS seen
    FROM strings),
covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged),
marked AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        AS passage
    FROM placed),
judged AS (
    SELECT doc_id, place, word, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS seen FROM passages),
covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
