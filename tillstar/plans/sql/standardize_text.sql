-- uses: stripped_cells
WITH titled AS (
  SELECT
    row_pos,
    array_to_string(
      list_transform(
        regexp_extract_all(COLUMNS('customer_(first|last)_name'), '\pL+|\PL+|^$'),
        lambda word: CASE WHEN regexp_matches(word, '\pL') THEN upper(word[1]) || lower(word[2:]) ELSE word END
      ),
      ''
    ) AS '\1_name'
  FROM stripped_cells
)
SELECT
  row_pos, payment_method, cashier_name,
  coalesce(first_name, 'unknown') AS customer_first_name,
  coalesce(last_name, 'unknown') AS customer_last_name,
  lower(customer_email) AS customer_email,
  customer_phone, customer_city, customer_province,
  coalesce(customer_loyalty_tier, 'Bronze') AS customer_loyalty_tier,
  store_name, store_city, store_province, store_region, store_manager,
  sku, product_name, category, sub_category, supplier
FROM stripped_cells JOIN titled USING (row_pos)
