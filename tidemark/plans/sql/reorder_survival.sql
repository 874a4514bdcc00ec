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
), observed AS (
  SELECT * FROM days WHERE order_date <= (SELECT max(load_date) FROM order_drops)
), firsts AS (
  SELECT customer_id, min(order_date) AS first_date FROM observed GROUP BY customer_id
), waited AS (
  SELECT f.customer_id, min(o.order_date) IS NOT NULL AS reordered,
    date_diff('day', f.first_date, coalesce(min(o.order_date), (SELECT max(load_date) FROM order_drops))) AS days
  FROM firsts f LEFT JOIN observed o ON o.customer_id = f.customer_id AND o.order_date > f.first_date
  GROUP BY f.customer_id, f.first_date
), steps AS (
  SELECT days, (SELECT count(*) FROM waited w WHERE w.days >= r.days) AS at_risk, count(*) AS reordered
  FROM waited r WHERE reordered GROUP BY days
)
SELECT days::INTEGER AS days, at_risk, reordered,
  1 - (SELECT product(1 - s.reordered / s.at_risk) FROM steps s WHERE s.days <= steps.days) AS share
FROM steps
