WITH single AS (
  SELECT *, lag(row(first_name, last_name, email, city, state)) OVER w AS before_values, row_number() OVER w AS pos
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, effective_start_date
      ORDER BY effective_end_date DESC NULLS FIRST, created_at DESC, customer_sk DESC NULLS LAST,
        first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) AS rn
    FROM dim_customer_prior WHERE customer_id IS NOT NULL)
  WHERE rn = 1
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_start_date)
), chain AS (
  SELECT *, lead(effective_start_date) OVER (PARTITION BY customer_id ORDER BY effective_start_date) AS next_start
  FROM single
  WHERE pos = 1 OR row(first_name, last_name, email, city, state) IS DISTINCT FROM before_values
)
SELECT customer_sk, customer_id, first_name, last_name, email, city, state,
  effective_start_date, next_start AS effective_end_date, next_start IS NULL AS is_current, created_at
FROM chain
