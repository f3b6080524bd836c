-- uses: sale_details
SELECT
  *,
  (rank() OVER (store ORDER BY revenue DESC))::INTEGER AS revenue_rank,
  CASE WHEN sum(revenue) OVER store > 0 THEN revenue / sum(revenue) OVER store END AS store_share
FROM (
  SELECT store_name, sku, sum(amount)::DECIMAL(18, 2) AS revenue
  FROM sale_details WHERE store_name IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
)
WINDOW store AS (PARTITION BY store_name)
QUALIFY revenue_rank <= 5
