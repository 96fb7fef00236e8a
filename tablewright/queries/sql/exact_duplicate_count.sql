SELECT count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM raw_orders))
           AS surplus_with_id,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_seq, order_id) FROM raw_orders))
           AS surplus_without_id
FROM raw_orders
