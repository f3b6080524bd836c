-- uses: stored_members
WITH named AS (
  SELECT dimension, id, count(*) AS sales
  FROM fact_sales UNPIVOT (id FOR dimension IN (
    customer_id AS customers, store_id AS stores, product_id AS products, transaction_id AS transactions
  ))
  GROUP BY ALL
)
SELECT
  dimension,
  count(member) AS member_count,
  count(*) FILTER (sales IS NULL) AS unused_members,
  coalesce(sum(sales) FILTER (member IS NULL), 0)::BIGINT AS orphan_sales,
  count(*) FILTER (member IS NULL) AS orphan_keys,
  count(member) - count(DISTINCT member) AS repeated_tuples
FROM stored_members FULL JOIN named USING (dimension, id) GROUP BY dimension
