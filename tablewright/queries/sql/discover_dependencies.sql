WITH names AS (
    SELECT unnest(['order_id', 'clean_email', 'clean_phone', 'clean_city', 'clean_state',
                   'product_key', 'clean_category', 'clean_unit_price']) AS field
), cells AS (
    FROM (SELECT row_seq, COLUMNS(* EXCLUDE (row_seq))::VARCHAR FROM {standardize_orders})
    UNPIVOT (cell FOR field IN (COLUMNS(* EXCLUDE (row_seq))))
    WHERE field IN (FROM names)
), combinations AS (
    SELECT a.field AS determinant, b.field AS dependent, a.cell, b.cell AS other, count(*) AS n
    FROM cells a JOIN cells b USING (row_seq)
    GROUP BY ALL
), groups AS (
    SELECT determinant, dependent, cell, sum(n) AS total, max(n) AS most FROM combinations GROUP BY ALL
)
SELECT a.field AS determinant, b.field AS dependent,
       coalesce(sum(total), 0)::BIGINT AS compared_rows,
       count(cell) AS determinant_values,
       coalesce(sum(total - most), 0)::BIGINT AS violating_rows,
       sum(most) / sum(total) AS strength
FROM names a
JOIN names b ON a.field <> b.field
LEFT JOIN groups g ON g.determinant = a.field AND g.dependent = b.field
GROUP BY a.field, b.field
