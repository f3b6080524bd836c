SELECT
  sale_id, transaction_id, customer_id, store_id, product_id,
  dim_transactions.* EXCLUDE (transaction_id, transaction_type),
  dim_customers.* EXCLUDE customer_id,
  dim_stores.* EXCLUDE store_id,
  dim_products.* EXCLUDE product_id,
  qty, line_amount, stock_on_hand, reorder_threshold, transaction_type,
  coalesce(strftime(transaction_date, '%Y-%m'), 'unknown') AS sale_month
FROM fact_sales
LEFT JOIN dim_transactions USING (transaction_id)
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_stores USING (store_id)
LEFT JOIN dim_products USING (product_id)
