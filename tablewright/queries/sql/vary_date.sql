SELECT order_id,
       coalesce([strftime(order_date, '%Y-%m-%d'), strftime(order_date, '%-m/%-d/%Y'),
                 strftime(order_date, '%d-%m-%Y'), strftime(order_date, '%-m/%-d/%y')][layout + 1], '')
           AS varied_date,
       coalesce(if(layout = 3, year(order_date) BETWEEN 1969 AND 2068,
                   year(order_date) BETWEEN 1 AND 9999), false) AS round_trips
FROM (SELECT *, (order_id % 4 + 4) % 4 AS layout FROM {distinct_orders})
