SELECT 'customers' AS dimension, customer_id AS id, json_array(*COLUMNS(* EXCLUDE customer_id)) AS member
FROM dim_customers
UNION ALL
SELECT 'stores', store_id, json_array(*COLUMNS(* EXCLUDE store_id)) FROM dim_stores
UNION ALL
SELECT 'products', product_id, json_array(
  sku, product_name, category, sub_category,
  if(isnan(unit_price), NULL, unit_price + 0), if(isnan(cost_price), NULL, cost_price + 0), supplier
) FROM dim_products
UNION ALL
SELECT 'transactions', transaction_id, json_array(
  transaction_date, payment_method, cashier_name,
  if(isnan(transaction_amount), NULL, transaction_amount + 0),
  if(isnan(transaction_discount), NULL, transaction_discount + 0), transaction_type
) FROM dim_transactions
