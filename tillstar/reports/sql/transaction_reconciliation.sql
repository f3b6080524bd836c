-- uses: sale_details, rounded_transactions
SELECT
  transaction_id,
  count(sale_id) AS line_count,
  coalesce(sum(lines.amount), 0)::DECIMAL(18, 2) AS lines_total,
  CASE WHEN count(rounded_line_amount) = count(*)
    THEN min(receipts.amount + discount) - lines_total END::DECIMAL(18, 2) AS difference,
  CASE
    WHEN line_count = 0 THEN 'no_lines'
    WHEN difference IS NULL THEN 'incomplete'
    WHEN difference = 0 THEN 'balanced'
    ELSE 'mismatch'
  END AS status
FROM rounded_transactions receipts LEFT JOIN sale_details lines USING (transaction_id) GROUP BY transaction_id
