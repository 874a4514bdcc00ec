SELECT order_id, customer_id, product_id,
  CASE WHEN regexp_full_match(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DATE) END AS order_date,
  CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS total_amount,
  load_date
FROM order_drops
