-- uses: sale_details
SELECT
  row_number() OVER (ORDER BY
    sum(amount) DESC,
    translate(customer_last_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    customer_id
  ) AS position,
  customer_id, customer_last_name, customer_email, sum(amount)::DECIMAL(18, 2) AS revenue
FROM sale_details WHERE customer_email <> ''
GROUP BY customer_id, customer_last_name, customer_email
QUALIFY position BETWEEN 21 AND 40
