WITH b AS (
  SELECT customer_id, load_date, first_name, last_name, email, city, state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, load_date ORDER BY file_modified_at DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST) AS rn
    FROM customer_drops WHERE customer_id IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT b.*, row_number() OVER w AS pos, lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl,
         lag(email) OVER w AS pe, lag(city) OVER w AS pc, lag(state) OVER w AS ps
  FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)),
cur AS (SELECT * FROM dim_customer_prior WHERE is_current AND customer_id IS NOT NULL),
st AS (
  SELECT load_date, customer_id,
    CASE WHEN pos > 1 THEN
           CASE WHEN first_name IS NOT DISTINCT FROM pf AND last_name IS NOT DISTINCT FROM pl
                 AND email IS NOT DISTINCT FROM pe AND city IS NOT DISTINCT FROM pc AND state IS NOT DISTINCT FROM ps
                THEN 'unchanged' ELSE 'changed' END
         WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE c.customer_id = s.customer_id) THEN 'new'
         WHEN EXISTS (SELECT 1 FROM cur c WHERE c.customer_id = s.customer_id
                AND c.first_name IS NOT DISTINCT FROM s.first_name AND c.last_name IS NOT DISTINCT FROM s.last_name
                AND c.email IS NOT DISTINCT FROM s.email AND c.city IS NOT DISTINCT FROM s.city
                AND c.state IS NOT DISTINCT FROM s.state) THEN 'unchanged'
         ELSE 'changed' END AS status
  FROM s),
dates AS (SELECT DISTINCT load_date FROM customer_drops)
SELECT d.load_date,
  (SELECT count(*) FROM st WHERE st.load_date = d.load_date AND status = 'new') AS new_keys,
  (SELECT count(*) FROM st WHERE st.load_date = d.load_date AND status = 'changed') AS changed_keys,
  (SELECT count(*) FROM st WHERE st.load_date = d.load_date AND status = 'unchanged') AS unchanged_keys,
  (SELECT count(DISTINCT customer_id) FROM cur)
    + (SELECT count(*) FROM st WHERE st.status = 'new' AND st.load_date < d.load_date)
    - (SELECT count(*) FROM st WHERE st.load_date = d.load_date AND status IN ('changed', 'unchanged')) AS absent_keys
FROM dates d
