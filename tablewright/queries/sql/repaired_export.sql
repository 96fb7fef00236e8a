SELECT * FROM {raw_orders} ANTI JOIN {suggest_repairs} USING (row_seq)
UNION ALL
SELECT * EXCLUDE (repaired_fields) FROM {suggest_repairs}
