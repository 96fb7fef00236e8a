WITH dated AS (
    SELECT s.clean_order_date AS d, clean_quantity * clean_unit_price::DECIMAL(38, 2) AS amount,
           layout <> 'ymd' AND day(d) <= 12 AND day(d) <> month(d) AS ambiguous
    FROM {rebuild_staging} s JOIN {parse_order_dates} USING (row_seq)
    WHERE s.clean_order_date IS NOT NULL
), standard AS (
    SELECT make_date(year(d), month(d), 1) AS month_start, count(*) AS orders,
           count(*) FILTER (ambiguous) AS ambiguous, sum(amount) AS amount
    FROM dated GROUP BY 1
), swapped AS (
    SELECT make_date(year(d), if(ambiguous, day(d), month(d)), 1) AS month_start, sum(amount) AS amount
    FROM dated GROUP BY 1
)
SELECT month_start, coalesce(orders, 0) AS order_count, coalesce(ambiguous, 0) AS ambiguous_orders,
       coalesce(standard.amount, 0) AS revenue, coalesce(swapped.amount, 0) AS swapped_revenue
FROM standard FULL JOIN swapped USING (month_start)
