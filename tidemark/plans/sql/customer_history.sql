SELECT customer_id, count(*) AS versions, min(effective_start_date) AS first_start,
       max(effective_start_date) AS last_start,
       count(*) FILTER (WHERE is_current) AS current_rows, count(*) - 1 AS changes
FROM dim_customer_prior GROUP BY customer_id
