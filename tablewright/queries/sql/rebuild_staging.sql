SELECT * FROM {dedup_most_complete} JOIN {identity_key} USING (row_seq)
