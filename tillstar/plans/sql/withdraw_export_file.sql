-- uses: keyed_lines, compared_lines
WITH sales AS (
  SELECT min(row_pos) AS row_pos, max(file_no) > (SELECT min(file_no) FROM raw_sales) AS stays
  FROM compared_lines JOIN raw_sales USING (row_pos) GROUP BY content
)
SELECT table_name, removed_id
FROM (SELECT stays, customer_id, store_id, product_id, transaction_id, sale_id FROM keyed_lines JOIN sales USING (row_pos))
UNPIVOT (removed_id FOR table_name IN (
  customer_id AS customers, store_id AS stores, product_id AS products, transaction_id AS transactions, sale_id AS sales
))
GROUP BY ALL HAVING NOT bool_or(stays)
