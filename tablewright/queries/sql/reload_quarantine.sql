SELECT * FROM {normalize_orders@repaired_export}
