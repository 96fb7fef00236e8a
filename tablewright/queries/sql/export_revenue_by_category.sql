SELECT category, sum(quantity * i.unit_price::DECIMAL(38, 2)) AS revenue, count(*) AS line_items
FROM {build_order_items} i JOIN {build_products} USING (product_id)
GROUP BY category
ORDER BY revenue DESC
