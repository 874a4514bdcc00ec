SELECT customer_id, first_name, last_name, email, city, state, DATE '2026-02-01' AS effective_start_date,
  CAST(NULL AS DATE) AS effective_end_date, true AS is_current
FROM customer_drops WHERE load_date = DATE '2026-02-01'
