SELECT r.row_seq,
       CASE WHEN own.row_seq IS NULL THEN 'quarantined'
            WHEN own.row_seq <> own.sale_seq THEN 'first_pass'
            WHEN own.row_seq <> kept.row_seq THEN 'second_pass'
            ELSE 'kept' END AS fate,
       CASE fate WHEN 'first_pass' THEN own.sale_seq WHEN 'second_pass' THEN kept.row_seq END
           AS beaten_by,
       kept.row_seq AS survivor_seq,
       kept.order_id AS final_order_id
FROM {raw_orders} r
LEFT JOIN {loadable_rows} own ON own.row_seq = r.row_seq
LEFT JOIN {dedup_business_key} sale ON sale.row_seq = own.sale_seq
LEFT JOIN {rebuild_staging} kept ON kept.order_id = sale.order_id
