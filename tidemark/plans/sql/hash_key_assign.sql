SELECT customer_id, ('0x' || substr(sha256(customer_id), 1, 15))::BIGINT AS customer_sk
FROM (SELECT DISTINCT customer_id FROM customer_drops WHERE customer_id IS NOT NULL)
