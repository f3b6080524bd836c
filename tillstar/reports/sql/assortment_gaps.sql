-- uses: sale_details
WITH sold AS (
  SELECT store_region, store_name, sku FROM sale_details
  WHERE year(sale_day) = 2023 AND qty > 0 AND COLUMNS(['store_region', 'store_name', 'sku']) IS NOT NULL
), best AS (
  SELECT
    store_region, sku,
    (row_number() OVER (PARTITION BY store_region ORDER BY count(*) DESC, sku))::INTEGER AS region_rank,
    count(*) AS region_lines
  FROM sold GROUP BY store_region, sku QUALIFY region_rank <= 50
)
SELECT store_region, store_name, sku, region_rank, region_lines
FROM (SELECT DISTINCT store_region, store_name FROM sold)
JOIN best USING (store_region)
ANTI JOIN sold USING (store_region, store_name, sku)
