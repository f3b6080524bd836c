-- uses: stored_members, built_members, build_sales_fact
WITH matched AS (
  SELECT dimension, built_members.id AS built_id, min(stored_members.id) AS stored_id
  FROM built_members LEFT JOIN stored_members USING (dimension, member) GROUP BY ALL
), final AS (
  SELECT dimension, built_id, coalesce(
    stored_id,
    (SELECT coalesce(max(id), 0) FROM stored_members WHERE stored_members.dimension = matched.dimension)
      + row_number() OVER (PARTITION BY dimension, stored_id ORDER BY built_id)
  ) AS id
  FROM matched
)
SELECT
  sale_id + (SELECT coalesce(max(sale_id), 0) FROM fact_sales) AS sale_id,
  (SELECT id FROM final WHERE dimension = 'transactions' AND built_id = transaction_id) AS transaction_id,
  (SELECT id FROM final WHERE dimension = 'customers' AND built_id = customer_id) AS customer_id,
  (SELECT id FROM final WHERE dimension = 'stores' AND built_id = store_id) AS store_id,
  (SELECT id FROM final WHERE dimension = 'products' AND built_id = product_id) AS product_id,
  qty, line_amount, stock_on_hand, reorder_threshold
FROM build_sales_fact
