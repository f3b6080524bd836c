-- uses: sale_details
SELECT DISTINCT dense_rank() OVER (ORDER BY transaction_id, customer_id, store_id) AS basket, sku
FROM sale_details WHERE qty > 0 AND sku IS NOT NULL
