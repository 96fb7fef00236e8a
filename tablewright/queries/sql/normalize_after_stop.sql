-- A restarted run ends with the tables of an undisturbed one.
SELECT * FROM {normalize_orders}
