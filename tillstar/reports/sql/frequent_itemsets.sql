-- uses: basket_items
WITH RECURSIVE counted AS (
  SELECT *, count(DISTINCT basket) OVER () AS total FROM basket_items
), held(skus, basket, total) AS (
  SELECT DISTINCT []::VARCHAR[], basket, total FROM counted
  UNION ALL
  SELECT list_append(skus, sku), basket, total
  FROM held JOIN basket_items USING (basket) WHERE len(skus) = 0 OR sku > skus[-1]
  QUALIFY count(*) OVER (PARTITION BY skus, sku) >= greatest(5, 0.002 * total)
)
SELECT skus, len(skus)::INTEGER AS set_size, count(*) AS basket_count, count(*) / total AS support
FROM held WHERE len(skus) > 0 GROUP BY skus, total
