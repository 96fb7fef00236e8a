SELECT category, sum(amount) AS revenue, count(*) AS line_items
FROM {valued_items} JOIN stored_products USING (product_id)
GROUP BY category
ORDER BY revenue DESC
