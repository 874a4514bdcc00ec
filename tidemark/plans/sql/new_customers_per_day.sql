WITH first AS (
  SELECT customer_id, min(load_date) AS load_date FROM customer_drops
  WHERE customer_id IS NOT NULL GROUP BY customer_id),
fresh AS (
  SELECT load_date, count(*) AS n FROM first
  WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer_prior WHERE customer_id IS NOT NULL)
  GROUP BY load_date)
SELECT d.load_date, coalesce(f.n, 0) AS new_customers
FROM (SELECT DISTINCT load_date FROM customer_drops) d LEFT JOIN fresh f USING (load_date)
