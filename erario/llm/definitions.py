"""Reference DuckDB SQL for the repeated-words and near-duplicate cluster reports."""

REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, list(word) OVER ahead AS run
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
           len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS seen
    FROM windows
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts
LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               .regexp_extract_all('[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[i + 1:i + 4], ' ')
                          FOR i IN range(greatest(len(words) - 3, least(len(words), 1)))]) AS own
    FROM texts
), members AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS near, other.doc_id AS far
    FROM members AS one
    JOIN members AS other USING (shingle)
    GROUP BY near, far, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, far FROM reached JOIN links ON near = other
)
SELECT doc_id, any_value(len(own)) AS n_shingles, min(other) AS component_id
FROM sets
JOIN reached USING (doc_id)
GROUP BY doc_id
"""
