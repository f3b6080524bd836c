-- uses: line_members
SELECT
  row_number() OVER (ORDER BY row_pos) AS sale_id,
  dense_rank() OVER (ORDER BY receipt_seen) AS transaction_id,
  dense_rank() OVER (ORDER BY customer_seen) AS customer_id,
  dense_rank() OVER (ORDER BY store_seen) AS store_id,
  dense_rank() OVER (ORDER BY product_seen) AS product_id,
  *
FROM (
  SELECT
    *,
    min(row_pos) OVER (PARTITION BY receipt) AS receipt_seen,
    min(row_pos) OVER (PARTITION BY customer) AS customer_seen,
    min(row_pos) OVER (PARTITION BY store) AS store_seen,
    min(row_pos) OVER (PARTITION BY product) AS product_seen
  FROM line_members
)
