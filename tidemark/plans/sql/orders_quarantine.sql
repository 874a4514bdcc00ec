WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS a
  FROM order_drops)
SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, load_date, source_file,
  list_filter([CASE WHEN order_id IS NULL THEN 'missing_order_id' END, CASE WHEN order_date IS NOT NULL AND d IS NULL THEN 'bad_order_date' END,
    CASE WHEN quantity IS NOT NULL AND q IS NULL THEN 'bad_quantity' END, CASE WHEN total_amount IS NOT NULL AND a IS NULL THEN 'bad_total_amount' END], lambda x: x IS NOT NULL) AS reasons
FROM typed WHERE order_id IS NULL OR (order_date IS NOT NULL AND d IS NULL) OR (quantity IS NOT NULL AND q IS NULL)
  OR (total_amount IS NOT NULL AND a IS NULL)
