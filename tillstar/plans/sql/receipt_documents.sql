-- uses: sale_details
SELECT
  transaction_id, customer_id, store_id, transaction_date, store_name,
  list(
    {sale_id: sale_id, sku: sku, product_name: product_name, qty: rounded_qty, line_amount: rounded_line_amount}
    ORDER BY sale_id
  ) AS items,
  sum(amount)::DECIMAL(18, 2) AS total
FROM sale_details GROUP BY ALL
