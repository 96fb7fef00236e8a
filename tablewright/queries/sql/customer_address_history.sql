WITH visits AS (
    SELECT identity_key, order_id, lower(clean_city) AS city, clean_state AS state,
           row_number() OVER (PARTITION BY identity_key ORDER BY order_id)
           - row_number() OVER (PARTITION BY identity_key, city, state ORDER BY order_id) AS run
    FROM {rebuild_staging}
    WHERE clean_city <> '' AND clean_state <> ''
), runs AS (
    SELECT identity_key, city, state, run, min(order_id) AS from_order_id, count(*) AS order_count
    FROM visits GROUP BY ALL
)
SELECT identity_key, row_number() OVER in_order AS version_no, city, state, from_order_id,
       lead(from_order_id) OVER in_order AS until_order_id, until_order_id IS NULL AS is_current,
       order_count
FROM runs
WINDOW in_order AS (PARTITION BY identity_key ORDER BY from_order_id)
