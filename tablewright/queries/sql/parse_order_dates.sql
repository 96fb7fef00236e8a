WITH shaped AS (
    SELECT row_seq,
           regexp_replace(order_date, '^[\s\v]+|[\s\v]+$', '', 'g') AS stripped,
           CASE WHEN regexp_full_match(stripped, '\d{4}-\d\d?-\d\d?') THEN 'ymd'
                WHEN regexp_full_match(stripped, '\d\d?/\d\d?/\d{4}') THEN 'mdy'
                WHEN regexp_full_match(stripped, '\d\d?-\d\d?-\d{4}') THEN 'dmy'
                WHEN regexp_full_match(stripped, '\d\d?/\d\d?/\d\d') THEN 'mdy_short' END AS shape,
           try_cast(regexp_split_to_array(stripped, '[-/]') AS INTEGER[]) AS n
    FROM {raw_orders}
), parts AS (
    SELECT row_seq, shape,
           CASE shape WHEN 'ymd' THEN n
                      WHEN 'mdy' THEN [n[3], n[1], n[2]]
                      WHEN 'dmy' THEN [n[3], n[2], n[1]]
                      WHEN 'mdy_short' THEN [n[3] + if(n[3] >= 69, 1900, 2000), n[1], n[2]] END AS ymd
    FROM shaped
), dated AS (
    SELECT row_seq, shape, try(make_date(nullif(ymd[1], 0), ymd[2], ymd[3])) AS clean_order_date
    FROM parts
)
SELECT row_seq,
       CASE WHEN clean_order_date IS NOT NULL THEN shape END AS layout,
       clean_order_date,
       coalesce(clean_order_date, DATE '1900-01-01') AS load_date
FROM dated
