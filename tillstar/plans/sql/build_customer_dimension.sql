-- uses: keyed_lines
SELECT DISTINCT
  customer_id, customer_first_name, customer_last_name, customer_email, customer_phone,
  customer_city, customer_province, customer_loyalty_tier, customer_since
FROM keyed_lines
