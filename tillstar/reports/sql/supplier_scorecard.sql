-- uses: sale_details
SELECT
  supplier,
  count(*) AS line_count,
  count(DISTINCT sku) AS sku_count,
  string_agg(DISTINCT category, '|' ORDER BY category) AS categories,
  sum(amount)::DECIMAL(18, 2) AS revenue,
  coalesce(sum(rounded_qty) FILTER (rounded_qty > 0), 0)::DECIMAL(18, 2) AS units_sold,
  coalesce(-sum(rounded_qty) FILTER (rounded_qty < 0), 0)::DECIMAL(18, 2) AS units_returned,
  units_returned / nullif(units_sold, 0) AS return_rate
FROM sale_details WHERE supplier IS NOT NULL GROUP BY supplier HAVING count(*) >= 10
