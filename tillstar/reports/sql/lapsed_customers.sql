-- uses: purchases
SELECT
  customer_email,
  max(transaction_date) AS last_purchase_at,
  last(customer_loyalty_tier ORDER BY transaction_date, sale_id) AS customer_loyalty_tier,
  sum(amount)::DECIMAL(18, 2) AS spend
FROM purchases GROUP BY customer_email HAVING count(DISTINCT sale_day) >= 2 AND max(sale_day) < DATE '2023-07-01'
