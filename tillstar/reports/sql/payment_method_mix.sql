-- uses: rounded_transactions
SELECT
  date_trunc('month', transaction_date)::DATE AS sale_month,
  count(*) AS transaction_count,
  coalesce(sum(amount) FILTER (lower(payment_method) = 'card'), 0)::DECIMAL(18, 2) AS card,
  coalesce(sum(amount) FILTER (lower(payment_method) = 'cash'), 0)::DECIMAL(18, 2) AS cash,
  coalesce(sum(amount) FILTER (lower(payment_method) = 'mobile'), 0)::DECIMAL(18, 2) AS mobile,
  coalesce(sum(amount) FILTER (lower(payment_method) = 'voucher'), 0)::DECIMAL(18, 2) AS voucher,
  (coalesce(sum(amount), 0) - card - cash - mobile - voucher)::DECIMAL(18, 2) AS other,
  coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total
FROM rounded_transactions GROUP BY sale_month
