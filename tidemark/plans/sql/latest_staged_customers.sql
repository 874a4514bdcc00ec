SELECT customer_id, first_name, last_name, email, city, state, load_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC, file_modified_at DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
    state DESC NULLS LAST) AS rn
  FROM customer_drops WHERE customer_id IS NOT NULL) WHERE rn = 1
