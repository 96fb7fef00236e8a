WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE doc_id IS NOT NULL
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), windows AS (
    SELECT item_id, unnest([words[n + 1 : n + 13] FOR n IN range(greatest(len(words) - 12, 1))]) AS content
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, place + unnest(range(width)) AS place
    FROM (SELECT doc_id, place, width, words[:width] AS content
          FROM ahead, (SELECT DISTINCT len(content) AS width FROM windows)
          WHERE len(words) >= width)
    JOIN windows USING (content)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
