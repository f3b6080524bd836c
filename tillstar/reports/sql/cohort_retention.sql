-- uses: purchases
WITH cohorts AS (
  SELECT customer_email, min(sale_month) AS cohort_month, count(*) OVER (PARTITION BY min(sale_month)) AS cohort_size
  FROM purchases GROUP BY customer_email
)
SELECT
  cohort_month,
  date_diff('month', cohort_month, sale_month)::INTEGER AS months_since,
  count(DISTINCT customer_email) AS active_shoppers,
  cohort_size,
  active_shoppers / cohort_size AS retention
FROM purchases JOIN cohorts USING (customer_email) GROUP BY cohort_month, months_since, cohort_size
