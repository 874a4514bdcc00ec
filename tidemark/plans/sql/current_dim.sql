SELECT * FROM dim_customer_prior WHERE is_current
