SELECT
  *,
  CASE WHEN abs(transaction_amount) < 1e12 THEN transaction_amount::VARCHAR::DECIMAL(18, 2) END AS amount,
  CASE WHEN abs(transaction_discount) < 1e12 THEN transaction_discount::VARCHAR::DECIMAL(18, 2) END AS discount
FROM dim_transactions
