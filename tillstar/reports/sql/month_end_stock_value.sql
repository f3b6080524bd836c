-- uses: sale_details
WITH standing AS (
  SELECT store_name, month_end, greatest(rounded_stock_on_hand, 0)::DECIMAL(20, 2) AS stock, rounded_cost_price
  FROM sale_details
  JOIN (SELECT last_day(unnest(generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH))) AS month_end)
    ON sale_day <= month_end
  WHERE store_name IS NOT NULL AND sku IS NOT NULL AND rounded_stock_on_hand + rounded_cost_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_name, sku, month_end ORDER BY transaction_date DESC, sale_id DESC) = 1
)
SELECT
  store_name, month_end, count(*) AS sku_count, sum(stock)::DECIMAL(18, 2) AS units,
  sum(stock * rounded_cost_price)::DECIMAL(24, 4) AS stock_value
FROM standing GROUP BY ALL
