-- uses: keyed_lines
SELECT DISTINCT
  transaction_id, transaction_date, payment_method, cashier_name,
  transaction_amount, transaction_discount, transaction_type
FROM keyed_lines
