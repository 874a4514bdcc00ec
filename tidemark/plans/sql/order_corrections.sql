WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY order_id ORDER BY load_date, file_modified_at, customer_id NULLS FIRST,
      product_id NULLS FIRST, order_date NULLS FIRST, quantity NULLS FIRST, total_amount NULLS FIRST) AS first_rn,
    row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, file_modified_at DESC, customer_id DESC NULLS LAST,
      product_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST, total_amount DESC NULLS LAST) AS last_rn
  FROM order_drops WHERE order_id IS NOT NULL),
ends AS (
  SELECT f.order_id, f.load_date AS first_load_date, l.load_date AS load_date,
    CASE WHEN regexp_full_match(trim(f.quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(f.quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS first_quantity, CASE WHEN regexp_full_match(trim(l.quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(l.quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(trim(f.total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS first_total_amount, CASE WHEN regexp_full_match(trim(l.total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(l.total_amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS total_amount
  FROM ranked f JOIN ranked l ON f.order_id = l.order_id AND f.first_rn = 1 AND l.last_rn = 1)
SELECT *, total_amount - first_total_amount AS amount_change FROM ends
WHERE first_quantity IS DISTINCT FROM quantity OR first_total_amount IS DISTINCT FROM total_amount
