-- uses: line_members
SELECT
  min(row_pos) AS first_row_pos, count(*) AS copies, sku, (sum(amount) - min(amount))::DECIMAL(18, 2) AS excess_revenue
FROM line_members
GROUP BY receipt, customer, store, product, sku, qty, line_amount, stock_on_hand, reorder_threshold
HAVING count(*) > 1
