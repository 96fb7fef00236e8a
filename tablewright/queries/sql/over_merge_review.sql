SELECT sale_seq AS kept_seq, arg_min(order_id, row_seq) AS kept_order_id, count(*) AS row_count,
       count(DISTINCT order_id) AS id_count, count(DISTINCT clean_unit_price) AS price_count,
       count(DISTINCT clean_status) AS status_count,
       sum(amount) FILTER (row_seq = id_seq AND row_seq <> sale_seq) AS amount_at_stake
FROM (SELECT *, min(row_seq) OVER (PARTITION BY sale_seq, order_id) AS id_seq FROM {loadable_rows})
GROUP BY sale_seq
HAVING id_count > 1
