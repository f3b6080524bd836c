-- uses: sale_details, purchases
SELECT
  refund.sale_id AS refund_sale_id,
  bought.sale_id AS original_sale_id,
  (refund.sale_day - bought.sale_day)::INTEGER AS days_between
FROM sale_details refund
LEFT JOIN purchases bought
  ON bought.customer_email = refund.customer_email AND bought.sku = refund.sku
  AND bought.transaction_date BETWEEN refund.transaction_date - INTERVAL 90 DAY AND refund.transaction_date
WHERE refund.qty < 0
QUALIFY row_number() OVER (PARTITION BY refund.sale_id ORDER BY bought.transaction_date DESC, bought.sale_id DESC) = 1
