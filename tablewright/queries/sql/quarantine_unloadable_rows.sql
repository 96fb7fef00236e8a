SELECT row_seq, j.reasons, r.* EXCLUDE (row_seq)
FROM {judged_rows} j JOIN {raw_orders} r USING (row_seq)
WHERE j.reasons IS NOT NULL
