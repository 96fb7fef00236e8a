WITH cells AS (
    FROM (SELECT order_id, COLUMNS(* EXCLUDE (row_seq, order_id))::VARCHAR FROM {dedup_business_key})
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (order_id))))
), drifted AS (
    SELECT order_id, field, count(*) AS row_count FROM cells
    GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
SELECT order_id, row_count, string_agg(field, ',' ORDER BY field) AS drifted_fields,
       row_seq AS kept_seq
FROM drifted JOIN {rebuild_staging} USING (order_id)
GROUP BY ALL
