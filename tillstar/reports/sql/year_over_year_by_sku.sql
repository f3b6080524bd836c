-- uses: sale_details
SELECT
  sku,
  (sum(amount) FILTER (year(sale_day) = 2022))::DECIMAL(18, 2) AS revenue_2022,
  (sum(amount) FILTER (year(sale_day) = 2023))::DECIMAL(18, 2) AS revenue_2023,
  (coalesce(revenue_2023, 0) - coalesce(revenue_2022, 0))::DECIMAL(18, 2) AS revenue_change,
  CASE WHEN revenue_2022 IS NULL THEN 'new' WHEN revenue_2023 IS NULL THEN 'dropped' ELSE 'continued' END AS status
FROM sale_details WHERE sku IS NOT NULL AND year(sale_day) IN (2022, 2023) GROUP BY sku
