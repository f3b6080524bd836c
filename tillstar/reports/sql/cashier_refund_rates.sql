-- uses: sale_details
SELECT
  *,
  refund_count / transaction_count AS refund_rate,
  sum(refund_count) OVER store / sum(transaction_count) OVER store AS store_rate,
  refund_count >= 3
    AND refund_count * sum(transaction_count) OVER store > 2 * transaction_count * sum(refund_count) OVER store
    AS flagged
FROM (
  SELECT
    store_name, cashier_name,
    count(DISTINCT transaction_id) AS transaction_count,
    count(DISTINCT transaction_id) FILTER (transaction_type = 'Refund') AS refund_count
  FROM sale_details WHERE store_name IS NOT NULL AND cashier_name IS NOT NULL GROUP BY ALL
)
WINDOW store AS (PARTITION BY store_name)
