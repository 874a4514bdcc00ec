SELECT from_city, city AS to_city, count(*) AS moves FROM (
  SELECT city, lag(city) OVER w AS from_city, row_number() OVER w AS pos
  FROM dim_customer_prior
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_start_date, created_at, customer_sk))
WHERE pos > 1 AND from_city IS DISTINCT FROM city
GROUP BY from_city, city
