"""DuckDB SQL for the corpus query that SQL can state. The tests compare the two."""

REPEATED_PASSAGES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents
),
blocks AS (
    SELECT row_no, doc_id, block_start, substr(digits, 2 * block_start + 1, 300) AS digits
    FROM (SELECT *, unnest(range(0, length(digits) // 2, 100)) AS block_start FROM texts)
),
bytes AS (
    SELECT row_no, doc_id, block_start + step AS position, substr(digits, 2 * step + 1, 100) AS ahead
    FROM (SELECT *, unnest(range(least(100, length(digits) // 2))) AS step FROM blocks)
),
judged AS (
    SELECT row_no, position, left(ahead, 2) AS byte,
           length(ahead) = 100 AND earliest IS DISTINCT FROM doc_id AS starts_repeat
    FROM bytes JOIN (SELECT ahead, min(doc_id) AS earliest FROM bytes GROUP BY ahead) USING (ahead)
),
covered AS (
    SELECT *, bool_or(starts_repeat) OVER (in_order ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed,
           bool_or(starts_repeat) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged WINDOW in_order AS (PARTITION BY row_no ORDER BY position)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
"""
