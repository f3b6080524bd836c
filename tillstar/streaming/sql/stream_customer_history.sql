-- uses: standardize_text, parse_mixed_dates
WITH days AS (
  SELECT
    customer_email AS email,
    transaction_date::DATE AS valid_from,
    struct_pack(
      customer_first_name, customer_last_name, customer_email, customer_phone,
      customer_city, customer_province, customer_loyalty_tier, customer_since
    ) AS details
  FROM standardize_text JOIN parse_mixed_dates USING (row_pos)
  WHERE customer_email <> '' AND transaction_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email, valid_from ORDER BY transaction_date DESC, row_pos DESC) = 1
), changes AS (
  FROM days QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY email ORDER BY valid_from)
)
SELECT details.*, row_number() OVER versions AS version_no, valid_from, lead(valid_from) OVER versions - 1 AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY email ORDER BY valid_from)
