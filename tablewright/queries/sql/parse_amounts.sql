SELECT row_seq,
       CASE WHEN price = '' THEN 0 ELSE try_cast(price AS DECIMAL(18, 2)) END::DECIMAL(18, 2)
           AS clean_unit_price,
       CASE WHEN trim(quantity, ' ') = '' THEN 1
            WHEN units = '' THEN 0
            ELSE try_cast(units AS BIGINT) END AS clean_quantity
FROM (
    SELECT row_seq, quantity,
           regexp_extract(unit_price, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS price,
           regexp_extract(quantity, '^[\s\v]*([+-]?\d+)', 1) AS units
    FROM {raw_orders}
)
