WITH state AS (
  SELECT order_id, customer_id, product_id,
    CASE WHEN regexp_full_match(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS total_amount,
    load_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, file_modified_at DESC,
          customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
          quantity DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
        FROM order_drops WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, revenue FROM (
  SELECT customer_id, sum(total_amount) AS revenue FROM state
  WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY customer_id)
ORDER BY revenue DESC, customer_id LIMIT 10
