WITH batch AS (
  SELECT customer_id, first_name, last_name, email, city, state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_modified_at DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST) AS rn
    FROM customer_drops WHERE customer_id IS NOT NULL AND load_date = DATE '2026-02-01') WHERE rn = 1),
cur AS (SELECT * FROM dim_customer_prior WHERE is_current),
opened AS (
  SELECT b.* FROM batch b WHERE NOT EXISTS (
    SELECT 1 FROM cur c WHERE c.customer_id = b.customer_id
      AND c.first_name IS NOT DISTINCT FROM b.first_name AND c.last_name IS NOT DISTINCT FROM b.last_name
      AND c.email IS NOT DISTINCT FROM b.email AND c.city IS NOT DISTINCT FROM b.city AND c.state IS NOT DISTINCT FROM b.state)),
closing AS (
  SELECT d.*, d.is_current AND b.customer_id IS NOT NULL AND (
      d.first_name IS DISTINCT FROM b.first_name OR d.last_name IS DISTINCT FROM b.last_name OR
      d.email IS DISTINCT FROM b.email OR d.city IS DISTINCT FROM b.city OR d.state IS DISTINCT FROM b.state) AS chg
  FROM dim_customer_prior d LEFT JOIN batch b ON d.customer_id = b.customer_id)
SELECT customer_id, first_name, last_name, email, city, state, effective_start_date,
  CASE WHEN chg THEN DATE '2026-02-01' ELSE effective_end_date END AS effective_end_date,
  CASE WHEN chg THEN false ELSE is_current END AS is_current
FROM closing
UNION ALL
SELECT customer_id, first_name, last_name, email, city, state, DATE '2026-02-01', CAST(NULL AS DATE), true FROM opened
