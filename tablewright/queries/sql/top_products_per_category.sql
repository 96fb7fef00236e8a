SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER AS rank_no,
       product_id, product_name, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0)::DOUBLE AS category_share
FROM (SELECT product_id, sum(amount) AS revenue FROM {valued_items} WHERE amount IS NOT NULL GROUP BY 1)
JOIN stored_products USING (product_id)
QUALIFY rank_no <= 3
