-- uses: sale_details
SELECT
  sale_id, sku,
  rounded_line_amount / rounded_qty AS charged_unit_price,
  (rounded_line_amount - rounded_qty::DECIMAL(20, 2) * rounded_unit_price)::DECIMAL(24, 4) AS price_gap,
  coalesce(abs(price_gap) > 0.01, false) AS off_list,
  greatest(rounded_qty::DECIMAL(20, 2) * rounded_cost_price - rounded_line_amount, 0)::DECIMAL(24, 4) AS loss,
  loss > 0 AS below_cost
FROM sale_details WHERE rounded_qty > 0 AND rounded_line_amount IS NOT NULL AND (off_list OR below_cost)
