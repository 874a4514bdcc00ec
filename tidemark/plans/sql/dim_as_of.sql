SELECT * FROM dim_customer_prior
WHERE effective_start_date <= DATE '2025-12-01'
  AND (effective_end_date IS NULL OR DATE '2025-12-01' < effective_end_date)
