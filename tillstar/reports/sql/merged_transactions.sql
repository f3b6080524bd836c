-- uses: sale_details
SELECT
  transaction_id,
  count(DISTINCT (customer_id, store_id)) AS basket_count,
  count(DISTINCT customer_id) AS customer_count,
  count(DISTINCT store_id) AS store_count,
  count(*) AS line_count,
  sum(amount)::DECIMAL(18, 2) AS revenue
FROM sale_details GROUP BY transaction_id HAVING basket_count > 1
