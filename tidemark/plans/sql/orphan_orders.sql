SELECT order_id, customer_id, load_date, source_file FROM order_drops o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_drops c WHERE c.customer_id = o.customer_id)
  AND NOT EXISTS (SELECT 1 FROM dim_customer_prior d WHERE d.customer_id = o.customer_id)
