WITH seen AS (
  SELECT DISTINCT 'customers' AS entity, load_date FROM customer_drops
  UNION SELECT DISTINCT 'orders', load_date FROM order_drops),
span AS (SELECT CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS load_date FROM seen)
SELECT e.entity, s.load_date FROM (VALUES ('customers'), ('orders')) e(entity), span s
WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.entity = e.entity AND x.load_date = s.load_date)
