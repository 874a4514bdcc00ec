WITH batch AS (
  SELECT customer_id, first_name, last_name, email, city, state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_modified_at DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST) AS rn
    FROM customer_drops WHERE customer_id IS NOT NULL AND load_date = DATE '2026-02-01') WHERE rn = 1),
cur AS (SELECT * FROM dim_customer_prior WHERE is_current),
status AS (
  SELECT coalesce(b.customer_id, c.customer_id) AS customer_id,
    CASE WHEN b.customer_id IS NULL THEN 'absent'
         WHEN NOT EXISTS (SELECT 1 FROM cur x WHERE x.customer_id = b.customer_id) THEN 'new'
         WHEN EXISTS (SELECT 1 FROM cur x WHERE x.customer_id = b.customer_id
              AND x.first_name IS NOT DISTINCT FROM b.first_name AND x.last_name IS NOT DISTINCT FROM b.last_name
              AND x.email IS NOT DISTINCT FROM b.email AND x.city IS NOT DISTINCT FROM b.city
              AND x.state IS NOT DISTINCT FROM b.state) THEN 'unchanged'
         ELSE 'changed' END AS status
  FROM batch b FULL OUTER JOIN (SELECT DISTINCT customer_id FROM cur WHERE customer_id IS NOT NULL) c ON b.customer_id = c.customer_id)
SELECT b.* FROM batch b JOIN status s USING (customer_id) WHERE s.status = 'changed'
