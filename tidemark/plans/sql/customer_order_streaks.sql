WITH latest AS (
  SELECT customer_id, product_id, order_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, file_modified_at DESC,
          customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
          quantity DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
        FROM order_drops WHERE order_id IS NOT NULL)
  WHERE rn = 1 AND customer_id IS NOT NULL
), trimmed AS (
  SELECT customer_id, trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS order_date FROM latest
), days AS (
  SELECT DISTINCT customer_id, TRY_CAST(order_date AS DATE) AS order_date
  FROM trimmed WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(order_date AS DATE) IS NOT NULL
), weeks AS (
  SELECT DISTINCT customer_id, date_trunc('week', order_date)::DATE AS week FROM days
), starts AS (
  SELECT w.customer_id, w.week FROM weeks w ANTI JOIN weeks p ON p.customer_id = w.customer_id AND p.week = w.week - 7
), ends AS (
  SELECT w.customer_id, w.week FROM weeks w ANTI JOIN weeks n ON n.customer_id = w.customer_id AND n.week = w.week + 7
), runs AS (
  SELECT s.customer_id, s.week AS first_week, min(e.week) AS last_week
  FROM starts s JOIN ends e ON e.customer_id = s.customer_id AND e.week >= s.week GROUP BY s.customer_id, s.week
), measured AS (
  SELECT customer_id, (date_diff('day', first_week, last_week) // 7 + 1)::INTEGER AS weeks, first_week, last_week,
    row_number() OVER (PARTITION BY customer_id ORDER BY last_week - first_week DESC, last_week DESC) AS place
  FROM runs
)
SELECT customer_id, weeks, first_week, last_week FROM measured WHERE place = 1
