SELECT 'customers' AS table_name, customer_id AS id FROM dim_customers
UNION ALL SELECT 'stores', store_id FROM dim_stores
UNION ALL SELECT 'products', product_id FROM dim_products
UNION ALL SELECT 'transactions', transaction_id FROM dim_transactions
UNION ALL SELECT 'sales', sale_id FROM fact_sales
