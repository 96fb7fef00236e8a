-- All of the export followed by all of the feed, as one input.
SELECT row_number() OVER (ORDER BY received_at IS NOT NULL, row_seq) AS row_seq,
       * EXCLUDE (row_seq, received_at, sent_at)
FROM (FROM raw_orders UNION ALL BY NAME FROM order_feed)
