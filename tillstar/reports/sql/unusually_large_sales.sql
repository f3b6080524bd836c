-- uses: sale_details
SELECT
  sale_id, sku, rounded_qty AS qty,
  count(*) OVER same_sku - 1 AS peer_count,
  (sum(rounded_qty) OVER same_sku - rounded_qty) / peer_count AS peer_mean_qty
FROM sale_details WHERE rounded_qty > 0 AND sku IS NOT NULL
WINDOW same_sku AS (PARTITION BY sku)
QUALIFY peer_count >= 10 AND rounded_qty * peer_count > 5 * (sum(rounded_qty) OVER same_sku - rounded_qty)
