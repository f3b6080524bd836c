-- uses: sale_details
WITH ranked AS (
  SELECT
    sku, sum(amount)::DECIMAL(18, 2) AS revenue,
    row_number() OVER best_first AS position,
    sum(sum(amount)) OVER best_first AS so_far,
    sum(sum(amount)) OVER () AS total
  FROM sale_details WHERE sku IS NOT NULL GROUP BY sku HAVING sum(amount) > 0
  WINDOW best_first AS (ORDER BY sum(amount) DESC, sku)
)
SELECT
  sku, revenue, position, so_far / total AS cumulative_share,
  CASE WHEN so_far - revenue < 0.80 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C'
  END AS abc_class
FROM ranked
