-- uses: purchases
SELECT
  customer_email, count(*) AS purchase_days, min(sale_day) AS first_day, max(sale_day) AS last_day,
  median(gap) AS median_gap, max(gap) AS longest_gap, arg_max(gap, sale_day) AS latest_gap
FROM (
  SELECT *, (sale_day - lag(sale_day) OVER (PARTITION BY customer_email ORDER BY sale_day))::INTEGER AS gap
  FROM (SELECT DISTINCT customer_email, sale_day FROM purchases)
)
GROUP BY customer_email HAVING count(*) >= 2
