WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS a
  FROM order_drops)
SELECT load_date, count(*) AS rows, count(DISTINCT source_file) AS files,
  count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
  count(*) FILTER (WHERE order_date IS NOT NULL AND d IS NULL) AS bad_order_date,
  count(*) FILTER (WHERE quantity IS NOT NULL AND q IS NULL) AS bad_quantity,
  count(*) FILTER (WHERE total_amount IS NOT NULL AND a IS NULL) AS bad_total_amount,
  count(*) - count(DISTINCT (order_id, customer_id, product_id, order_date, quantity, total_amount)) AS duplicate_lines
FROM typed GROUP BY load_date
