-- uses: basket_items
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY sku) AS holding, count(DISTINCT basket) OVER () AS total FROM basket_items
)
SELECT
  a.sku AS sku_a, b.sku AS sku_b,
  count(*) AS basket_count,
  count(*) / a.total AS support,
  count(*) / a.holding AS confidence_a_to_b,
  count(*) / b.holding AS confidence_b_to_a,
  count(*) * a.total / (a.holding * b.holding) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.total, a.holding, b.holding HAVING count(*) >= 3
