SELECT customer_id, first_name, last_name, email, city, state, load_date
FROM customer_drops WHERE load_date = DATE '2026-02-01'
