WITH v AS (
  SELECT load_date, customer_id, count(DISTINCT (customer_id, first_name, last_name, email, city, state)) AS variants
  FROM customer_drops GROUP BY load_date, customer_id)
SELECT d.load_date, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_key,
       count(DISTINCT customer_id) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT load_date, customer_id, first_name, last_name, email, city, state
                                          FROM customer_drops) x WHERE x.load_date = d.load_date) AS duplicate_lines,
       (SELECT count(*) FROM v WHERE v.load_date = d.load_date AND v.customer_id IS NOT NULL AND v.variants >= 2) AS conflicting_keys
FROM customer_drops d GROUP BY d.load_date
