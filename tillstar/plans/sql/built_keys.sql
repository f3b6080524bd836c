-- uses: keyed_lines
SELECT DISTINCT table_name, id
FROM (SELECT customer_id, store_id, product_id, transaction_id, sale_id FROM keyed_lines)
UNPIVOT (id FOR table_name IN (
  customer_id AS customers, store_id AS stores, product_id AS products, transaction_id AS transactions, sale_id AS sales
))
