-- uses: clean_sales_lines
WITH master AS (
  SELECT * EXCLUDE customer_id FROM dim_customers WHERE customer_email <> ''
  QUALIFY customer_id = max(customer_id) OVER (PARTITION BY customer_email)
), changes AS (
  SELECT COLUMNS('^customer_') FROM clean_sales_lines WHERE customer_email <> ''
  QUALIFY row_number() OVER (PARTITION BY customer_email ORDER BY transaction_date DESC NULLS LAST, row_pos DESC) = 1
), effective AS (
  FROM changes EXCEPT FROM master
)
SELECT *, CASE WHEN customer_email IN (SELECT customer_email FROM master) THEN 'updated' ELSE 'inserted' END AS action
FROM effective
UNION ALL
SELECT *, 'unchanged' FROM master ANTI JOIN effective USING (customer_email)
