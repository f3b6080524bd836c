-- uses: build_customer_dimension, build_store_dimension, build_product_dimension, build_transaction_dimension
SELECT 'customers' AS dimension, customer_id AS id, json_array(*COLUMNS(* EXCLUDE customer_id)) AS member
FROM build_customer_dimension
UNION ALL
SELECT 'stores', store_id, json_array(*COLUMNS(* EXCLUDE store_id)) FROM build_store_dimension
UNION ALL
SELECT 'products', product_id, json_array(
  sku, product_name, category, sub_category, unit_price + 0, cost_price + 0, supplier
) FROM build_product_dimension
UNION ALL
SELECT 'transactions', transaction_id, json_array(
  transaction_date, payment_method, cashier_name, transaction_amount + 0, transaction_discount + 0, transaction_type
) FROM build_transaction_dimension
