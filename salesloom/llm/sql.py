"""Brute-force DuckDB reference queries that define the expected output of repeated text removal.

The queries enumerate every window and require doc_id to be unique and non-null.
"""

REMOVE_REPEATED_PASSAGES = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
starts AS (SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

REMOVE_REPEATED_BYTES = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (SELECT *, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts),
windows AS (SELECT doc_id, place, bytes[place : place + 99] AS string FROM places),
starts AS (
    SELECT doc_id, place, hex(string[1 : 1]) AS byte,
        octet_length(string) = 100 AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed FROM starts),
spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""
