SELECT j.* EXCLUDE (reasons), sent_at, reasons
FROM {judged_rows@order_feed} j JOIN order_feed USING (row_seq)
