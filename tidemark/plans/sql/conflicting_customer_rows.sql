SELECT load_date, customer_id, count(*) AS rows,
       count(DISTINCT (customer_id, first_name, last_name, email, city, state)) AS variants
FROM customer_drops WHERE customer_id IS NOT NULL
GROUP BY load_date, customer_id
HAVING count(DISTINCT (customer_id, first_name, last_name, email, city, state)) >= 2
