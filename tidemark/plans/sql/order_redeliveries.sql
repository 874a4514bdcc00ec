SELECT order_id, count(*) AS deliveries,
  count(DISTINCT (order_id, customer_id, product_id, order_date, quantity, total_amount)) AS versions,
  min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM order_drops WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
