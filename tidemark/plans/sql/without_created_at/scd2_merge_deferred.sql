WITH staged AS (
  SELECT customer_id, first_name, last_name, email, city, state, load_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC, file_modified_at DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST) AS rn
    FROM customer_drops WHERE customer_id IS NOT NULL AND load_date <= DATE '2026-02-01') WHERE rn = 1),
cur AS (SELECT * FROM dim_customer_prior WHERE is_current)
SELECT d.customer_sk, d.customer_id, d.first_name, d.last_name, d.email, d.city, d.state, d.effective_start_date,
  CASE WHEN chg THEN DATE '2026-02-01' ELSE d.effective_end_date END AS effective_end_date,
  CASE WHEN chg THEN false ELSE d.is_current END AS is_current
FROM (SELECT d.*, d.is_current AND s.customer_id IS NOT NULL AND coalesce(
        d.first_name <> s.first_name OR d.last_name <> s.last_name OR d.email <> s.email OR
        d.city <> s.city OR d.state <> s.state, false) AS chg
      FROM dim_customer_prior d LEFT JOIN staged s ON d.customer_id = s.customer_id) d
UNION ALL
SELECT ('0x' || substr(sha256(customer_id), 1, 15))::BIGINT, customer_id, first_name, last_name, email, city, state,
  DATE '2026-02-01', CAST(NULL AS DATE), true
FROM staged s WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.customer_id = s.customer_id)
