-- uses: denormalized_sales_export
SELECT
  sale_id, transaction_date, store_name, sku, qty, line_amount,
  CASE WHEN line_amount < 100 THEN 'small' WHEN line_amount < 1000 THEN 'medium'
    WHEN NOT isnan(line_amount) THEN 'large' END AS size_band
FROM denormalized_sales_export
WHERE product_name ILIKE '%deluxe%' AND payment_method IN ('Card', 'Mobile') AND qty BETWEEN 2 AND 10
  AND year(transaction_date) = 2023 AND category IS DISTINCT FROM 'Toys'
