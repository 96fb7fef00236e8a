WITH RECURSIVE keys AS (
    SELECT product_key, count(*) AS line_items FROM {rebuild_staging} WHERE product_key <> '' GROUP BY 1
), shortened AS (
    SELECT product_key, place, product_key[:place - 1] || product_key[place + 1:] AS rest
    FROM keys, unnest(generate_series(1, length(product_key))) AS places(place)
), links(here, there) AS (
    SELECT a.product_key, b.product_key FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT product_key, rest FROM shortened WHERE rest IN (SELECT product_key FROM keys)
    UNION SELECT rest, product_key FROM shortened WHERE rest IN (SELECT product_key FROM keys)
), reach(product_key, line_items, here) AS (
    SELECT product_key, line_items, product_key FROM keys
    UNION
    SELECT product_key, line_items, there FROM reach JOIN links USING (here)
)
SELECT reach.product_key, reach.line_items,
       first(here ORDER BY keys.line_items DESC, here) AS canonical_key, count(*) AS cluster_size
FROM reach JOIN keys ON keys.product_key = here
GROUP BY ALL
