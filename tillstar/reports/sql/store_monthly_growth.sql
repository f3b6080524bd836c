-- uses: sale_details
WITH monthly AS (
  SELECT store_name, sale_month, sum(amount)::DECIMAL(18, 2) AS revenue
  FROM sale_details WHERE store_name IS NOT NULL AND sale_month IS NOT NULL GROUP BY ALL
)
SELECT
  monthly.*,
  earlier.revenue AS previous_revenue,
  CASE WHEN earlier.revenue > 0 THEN (monthly.revenue - earlier.revenue) / earlier.revenue END AS growth,
  (sum(monthly.revenue) OVER (
    PARTITION BY monthly.store_name, year(monthly.sale_month) ORDER BY monthly.sale_month
  ))::DECIMAL(18, 2) AS year_to_date
FROM monthly LEFT JOIN monthly earlier
  ON earlier.store_name = monthly.store_name AND earlier.sale_month + INTERVAL 1 MONTH = monthly.sale_month
