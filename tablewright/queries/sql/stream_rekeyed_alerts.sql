WITH sent AS (
    SELECT row_seq, l.order_id, sale_seq, sent_at
    FROM {loadable_rows@order_feed} l JOIN order_feed USING (row_seq)
)
SELECT later.row_seq, later.order_id, min(earlier.row_seq) AS earlier_seq,
       arg_min(earlier.order_id, earlier.row_seq) AS earlier_order_id
FROM sent later JOIN sent earlier USING (sale_seq)
WHERE earlier.row_seq < later.row_seq AND earlier.order_id <> later.order_id
  AND earlier.sent_at BETWEEN later.sent_at - INTERVAL 24 HOUR AND later.sent_at + INTERVAL 24 HOUR
GROUP BY ALL
