SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, load_date
FROM order_drops WHERE load_date = DATE '2026-02-10'
