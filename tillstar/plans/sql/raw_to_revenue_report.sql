-- uses: keyed_lines
SELECT
  store_region, category,
  count(*) AS line_count,
  sum(amount)::DECIMAL(18, 2) AS revenue,
  count(*) FILTER (transaction_type = 'Refund') AS refund_lines,
  count(DISTINCT customer_id) AS customer_count
FROM keyed_lines GROUP BY ALL
