WITH k AS (SELECT *, row_number() OVER () AS rid FROM dim_customer_prior WHERE customer_id IS NOT NULL),
issues AS (
  SELECT customer_id, 'no_current' AS issue FROM k GROUP BY customer_id HAVING count(*) FILTER (WHERE is_current) = 0
  UNION ALL
  SELECT customer_id, 'many_current' FROM k GROUP BY customer_id HAVING count(*) FILTER (WHERE is_current) > 1
  UNION ALL
  SELECT DISTINCT customer_id, 'flag_mismatch' FROM k WHERE is_current <> (effective_end_date IS NULL)
  UNION ALL
  SELECT DISTINCT a.customer_id, 'overlap' FROM k a JOIN k b
    ON a.customer_id = b.customer_id AND a.rid < b.rid
  WHERE (a.effective_end_date IS NULL OR a.effective_start_date < a.effective_end_date)
    AND (b.effective_end_date IS NULL OR b.effective_start_date < b.effective_end_date)
    AND a.effective_start_date < coalesce(b.effective_end_date, DATE '9999-12-31')
    AND b.effective_start_date < coalesce(a.effective_end_date, DATE '9999-12-31')
  UNION ALL
  SELECT DISTINCT customer_id, 'gap' FROM (
    SELECT customer_id, effective_end_date,
           lead(effective_start_date) OVER (PARTITION BY customer_id
             ORDER BY effective_start_date, effective_end_date NULLS LAST, created_at, customer_sk) AS nxt
    FROM k) WHERE effective_end_date < nxt
  UNION ALL
  SELECT DISTINCT customer_id, 'empty_interval' FROM k WHERE effective_end_date <= effective_start_date
  UNION ALL
  SELECT DISTINCT NULL, 'null_key' FROM dim_customer_prior WHERE customer_id IS NULL)
SELECT DISTINCT customer_id, issue FROM issues
