WITH dates AS (
  SELECT DISTINCT load_date AS seen FROM order_drops
), states AS (
  SELECT seen, order_id,
    CASE WHEN regexp_full_match(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS amount
  FROM (SELECT seen, order_drops.*, row_number() OVER (PARTITION BY seen, order_id ORDER BY load_date DESC, file_modified_at DESC,
          customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
          quantity DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
        FROM dates JOIN order_drops ON load_date <= seen WHERE order_id IS NOT NULL) WHERE rn = 1
), placed AS (
  SELECT * FROM states WHERE order_date IS NOT NULL
), steps AS (
  SELECT seen, lag(seen) OVER (ORDER BY seen) AS before FROM dates
), changes AS (
  SELECT coalesce(n.seen, o.seen) AS load_date, coalesce(n.order_date, o.order_date) AS order_date, count(*) AS changed_orders
  FROM placed n FULL JOIN (SELECT s.seen, p.order_id, p.order_date, p.amount FROM placed p JOIN steps s ON p.seen = s.before) o
    ON n.seen = o.seen AND n.order_id = o.order_id AND n.order_date = o.order_date
  WHERE n.order_id IS NULL OR o.order_id IS NULL OR n.amount IS DISTINCT FROM o.amount
  GROUP BY ALL
)
SELECT c.load_date, c.order_date, c.changed_orders, count(p.order_id) AS orders, coalesce(round(sum(p.amount), 2), 0) AS revenue
FROM changes c LEFT JOIN placed p ON p.seen = c.load_date AND p.order_date = c.order_date
GROUP BY ALL
