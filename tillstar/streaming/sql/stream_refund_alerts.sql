-- uses: rounded_transactions
SELECT cashier_name, window_start, count(*) AS refund_count, coalesce(-sum(amount), 0)::DECIMAL(18, 2) AS refunded
FROM (
  SELECT cashier_name, amount, transaction_date::DATE - unnest(range(7))::INTEGER AS window_start
  FROM rounded_transactions
  WHERE transaction_type = 'Refund' AND cashier_name IS NOT NULL AND transaction_date IS NOT NULL
)
GROUP BY cashier_name, window_start HAVING count(*) >= 3
