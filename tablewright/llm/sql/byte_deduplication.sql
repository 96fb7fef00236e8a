WITH split AS (
    SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents
), placed AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place, len(bytes) AS n_bytes
    FROM split
), windows AS (
    SELECT *, md5_number(string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS content
    FROM placed
), judged AS (
    SELECT *, place + 49 <= n_bytes AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), edged AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (removed) AS n_removed,
       count(byte) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN edged USING (doc_id)
GROUP BY doc_id
