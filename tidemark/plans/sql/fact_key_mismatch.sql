SELECT order_id, customer_id, ('0x' || substr(sha256(customer_id), 1, 15))::BIGINT AS customer_sk, load_date
FROM order_drops o WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customer_prior d WHERE d.is_current
                  AND d.customer_sk = ('0x' || substr(sha256(o.customer_id), 1, 15))::BIGINT)
