SELECT * FROM {normalize_orders@export_and_feed}
