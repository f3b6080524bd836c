-- uses: clean_sales_lines
SELECT
  store_name, sku, transaction_date AS read_at, stock_on_hand, reorder_threshold,
  stock_on_hand <= reorder_threshold AS needs_reorder
FROM clean_sales_lines
WHERE COLUMNS(['store_name', 'sku', 'transaction_date', 'stock_on_hand', 'reorder_threshold']) IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY store_name, sku ORDER BY transaction_date DESC, stock_on_hand, reorder_threshold DESC
) = 1
