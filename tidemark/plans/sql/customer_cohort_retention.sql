WITH latest AS (
  SELECT customer_id, trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS order_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, file_modified_at DESC,
          customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
          quantity DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
        FROM order_drops WHERE order_id IS NOT NULL)
  WHERE rn = 1 AND customer_id IS NOT NULL
), weeks AS (
  SELECT DISTINCT customer_id, date_trunc('week', TRY_CAST(order_date AS DATE))::DATE AS week
  FROM latest WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(order_date AS DATE) IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, (date_diff('day', cohort_week, week) // 7)::INTEGER AS weeks_after, cohort_size,
  count(*) AS customers, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
