-- uses: purchases
SELECT
  customer_email,
  (DATE '2024-01-01' - max(sale_day))::INTEGER AS recency_days,
  count(DISTINCT transaction_id) AS frequency,
  sum(amount)::DECIMAL(18, 2) AS monetary
FROM purchases WHERE sale_day < DATE '2024-01-01' GROUP BY customer_email
