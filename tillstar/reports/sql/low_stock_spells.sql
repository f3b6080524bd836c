-- uses: stock_readings
WITH runs AS (
  SELECT *, count(*) FILTER (NOT is_low) OVER shelf AS run, lead(transaction_date) OVER shelf AS next_read
  FROM stock_readings
  WINDOW shelf AS (PARTITION BY store_name, sku ORDER BY transaction_date, sale_id)
)
SELECT
  first(sale_id ORDER BY transaction_date, sale_id) AS first_sale_id,
  store_name, sku,
  min(transaction_date) AS started_at,
  last(next_read ORDER BY transaction_date, sale_id) AS recovered_at,
  count(*) AS reading_count,
  min(stock_on_hand) AS lowest_stock
FROM runs WHERE is_low GROUP BY store_name, sku, run
