-- uses: sale_details
SELECT
  *,
  (rank() OVER (PARTITION BY store_region ORDER BY revenue DESC))::INTEGER AS region_rank,
  (ntile(4) OVER (PARTITION BY store_region ORDER BY revenue DESC, store_name))::INTEGER AS quartile,
  (max(revenue) OVER (PARTITION BY store_region) - revenue)::DECIMAL(18, 2) AS behind_leader
FROM (
  SELECT store_region, store_name, sum(amount)::DECIMAL(18, 2) AS revenue
  FROM sale_details WHERE store_region IS NOT NULL AND store_name IS NOT NULL GROUP BY ALL
)
