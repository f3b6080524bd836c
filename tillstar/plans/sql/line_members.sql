-- uses: clean_sales_lines
SELECT
  clean_sales_lines.*,
  (SELECT file_no FROM raw_sales WHERE raw_sales.row_pos = clean_sales_lines.row_pos) AS file_no,
  CASE WHEN abs(line_amount) < 1e12 THEN line_amount::VARCHAR::DECIMAL(18, 2) ELSE 0 END AS amount,
  (
    transaction_date, payment_method, cashier_name, transaction_amount, transaction_discount, transaction_type
  ) AS receipt,
  (
    customer_first_name, customer_last_name, customer_email, customer_phone,
    customer_city, customer_province, customer_loyalty_tier, customer_since
  ) AS customer,
  (store_name, store_city, store_province, store_region, store_manager) AS store,
  (sku, product_name, category, sub_category, unit_price, cost_price, supplier) AS product
FROM clean_sales_lines
