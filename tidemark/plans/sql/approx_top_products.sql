SELECT product_id, count(*) AS est_lines FROM order_drops WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_drops WHERE product_id IS NOT NULL)
