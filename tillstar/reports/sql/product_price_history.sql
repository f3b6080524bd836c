-- uses: sale_details
WITH daily AS (
  SELECT sku, sale_day AS valid_from, max(rounded_unit_price) AS unit_price
  FROM sale_details WHERE qty > 0 AND COLUMNS(['sku', 'rounded_unit_price', 'sale_day']) IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT *, lag(unit_price) OVER (PARTITION BY sku ORDER BY valid_from) AS previous_price
  FROM daily QUALIFY previous_price IS DISTINCT FROM unit_price
)
SELECT
  sku, valid_from, lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) - 1 AS valid_to,
  unit_price, previous_price
FROM changes
