-- The lines that are neither empty nor a header, and whether each is a record.
SELECT *,
       regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){12}') AS is_record
FROM export_lines
WHERE line_text NOT IN ('', 'order_id,customer_name,email,phone,city,state,'
                            || 'product_name,category,unit_price,quantity,order_date,status')
