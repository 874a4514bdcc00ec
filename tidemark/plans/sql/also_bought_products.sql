WITH latest AS (
  SELECT customer_id, product_id, order_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, file_modified_at DESC,
          customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
          quantity DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
        FROM order_drops WHERE order_id IS NOT NULL)
  WHERE rn = 1 AND customer_id IS NOT NULL
), bought AS (
  SELECT DISTINCT customer_id, product_id FROM latest WHERE product_id IS NOT NULL
), shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL
), ranked AS (
  SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY buyers DESC, other_product_id))::INTEGER AS rank, other_product_id, buyers
  FROM shared
)
SELECT * FROM ranked WHERE rank <= 10
