SELECT * FROM dim_customers ORDER BY customer_id LIMIT 10
