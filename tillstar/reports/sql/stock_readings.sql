-- uses: sale_details
SELECT *, stock_on_hand <= reorder_threshold AS is_low
FROM sale_details
WHERE COLUMNS(['store_name', 'sku', 'transaction_date', 'stock_on_hand', 'reorder_threshold']) IS NOT NULL
