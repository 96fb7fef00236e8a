SELECT * FROM {dedup_business_key@order_feed}
