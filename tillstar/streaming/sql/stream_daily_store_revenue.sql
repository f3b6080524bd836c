-- uses: line_members
SELECT
  store_name, transaction_date::DATE AS sale_day, count(*) AS line_count,
  count(*) FILTER (transaction_type = 'Refund') AS refund_lines, sum(amount)::DECIMAL(18, 2) AS revenue
FROM line_members WHERE transaction_date IS NOT NULL GROUP BY ALL
