SELECT * FROM {orders_from_files@records_of_later_files}
