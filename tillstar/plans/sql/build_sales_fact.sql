-- uses: keyed_lines
SELECT sale_id, transaction_id, customer_id, store_id, product_id, qty, line_amount, stock_on_hand, reorder_threshold
FROM keyed_lines
