-- uses: purchases
WITH yearly AS (
  SELECT
    year(sale_day)::INTEGER AS sale_year,
    count(DISTINCT customer_email) FILTER (store_name = 'Online Store') AS online,
    count(DISTINCT customer_email) FILTER (store_name <> 'Online Store') AS shops,
    count(DISTINCT customer_email) AS all_shoppers
  FROM purchases WHERE store_name IS NOT NULL GROUP BY sale_year
)
SELECT
  sale_year, all_shoppers - shops AS online_only, all_shoppers - online AS shops_only,
  online + shops - all_shoppers AS both_channels, all_shoppers
FROM yearly
