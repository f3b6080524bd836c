-- uses: sale_details
WITH centred AS (
  SELECT
    category, sku,
    ln(unit_price) - avg(ln(unit_price)) OVER same_sku AS x,
    ln(qty) - avg(ln(qty)) OVER same_sku AS y,
    count(DISTINCT unit_price) OVER same_sku > 1 AS repriced
  FROM sale_details
  WHERE qty > 0 AND qty < 1e12 AND unit_price > 0 AND unit_price < 1e12 AND sku IS NOT NULL AND category IS NOT NULL
  WINDOW same_sku AS (PARTITION BY category, sku)
)
SELECT
  category, count(*) AS line_count, count(DISTINCT sku) AS sku_count,
  count(DISTINCT sku) FILTER (repriced) AS repriced_skus,
  CASE WHEN repriced_skus > 0 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY category
