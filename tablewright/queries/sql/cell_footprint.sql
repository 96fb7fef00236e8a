SELECT 12 * raw_rows AS raw_cells, 7 * customer_rows AS customer_cells,
       5 * product_rows AS product_cells, 4 * order_rows AS order_cells, 5 * item_rows AS item_cells,
       customer_cells + product_cells + order_cells + item_cells AS normalized_cells,
       (raw_cells - normalized_cells) / nullif(raw_cells, 0) AS reduction
FROM {run_audit_report}
