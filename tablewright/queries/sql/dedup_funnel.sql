SELECT *, raw_rows - quarantined_rows - after_order_id AS duplicates_removed,
       duplicates_removed / nullif(raw_rows, 0) AS removed_share
FROM (
    SELECT (SELECT count(*) FROM {raw_orders}) AS raw_rows,
           (SELECT count(*) FROM {quarantine_unloadable_rows}) AS quarantined_rows,
           (SELECT count(*) FROM {dedup_business_key}) AS after_business_key,
           (SELECT count(*) FROM {rebuild_staging}) AS after_order_id
)
