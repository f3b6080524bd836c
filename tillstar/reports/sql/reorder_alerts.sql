-- uses: sale_details, stock_readings
SELECT
  store_name, sku, transaction_date AS read_at, stock_on_hand, reorder_threshold, supplier,
  (
    SELECT coalesce(sum(sold.rounded_qty), 0) FROM sale_details sold
    WHERE sold.store_name = latest.store_name AND sold.sku = latest.sku
      AND sold.sale_day BETWEEN latest.sale_day - 27 AND latest.sale_day
  )::DECIMAL(18, 2) AS units_28d
FROM (
  FROM stock_readings
  QUALIFY row_number() OVER (PARTITION BY store_name, sku ORDER BY transaction_date DESC, sale_id DESC) = 1
) latest
WHERE is_low
