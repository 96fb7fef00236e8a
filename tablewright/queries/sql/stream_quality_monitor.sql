SELECT date_trunc('hour', coalesce(sent_at, received_at)) AS window_start, count(*) AS row_count,
       count(*) - count(clean_email) AS no_email, count(*) - count(clean_phone) AS no_phone,
       count(*) - count(clean_order_date) AS no_date, count(reasons) AS unloadable_rows,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_rows
FROM {judged_rows@order_feed} JOIN order_feed USING (row_seq)
GROUP BY ALL
