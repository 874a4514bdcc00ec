SELECT customer_id FROM (
  SELECT customer_id FROM customer_drops UNION SELECT customer_id FROM dim_customer_prior) k
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_drops o WHERE o.customer_id = k.customer_id)
