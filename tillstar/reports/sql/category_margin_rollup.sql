-- uses: sale_details
SELECT
  CASE grouping(category, sub_category) WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category' ELSE 'total' END AS level,
  category, sub_category,
  count(*) AS line_count,
  sum(amount)::DECIMAL(18, 2) AS revenue,
  sum(rounded_qty::DECIMAL(20, 2) * rounded_cost_price)::DECIMAL(24, 4) AS cost,
  (revenue - cost)::DECIMAL(24, 4) AS margin,
  margin / nullif(revenue, 0) AS margin_rate
FROM sale_details WHERE COLUMNS(['rounded_qty', 'rounded_line_amount', 'rounded_cost_price']) IS NOT NULL
GROUP BY ROLLUP (category, sub_category) HAVING count(*) > 0
