SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_seq, file_name,
       f[1] AS order_id, f[2] AS customer_name, f[3] AS email, f[4] AS phone, f[5] AS city,
       f[6] AS state, f[7] AS product_name, f[8] AS category, f[9] AS unit_price,
       f[10] AS quantity, f[11] AS order_date, f[12] AS status
FROM (
    SELECT file_name, line_no,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM {csv_lines}
    WHERE is_record
)
