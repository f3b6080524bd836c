-- uses: upload_records, validate_uploads
WITH numbered AS (
  SELECT upload_id, header, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
  FROM upload_records JOIN validate_uploads USING (upload_id) WHERE verdict = 'ok'
), cells AS (
  SELECT upload_id, record_no, name, CASE WHEN record[list_position(header, name)] NOT IN (
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A',
    '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
  ) THEN record[list_position(header, name)] END AS cell
  FROM (SELECT *, unnest(header) AS name FROM numbered)
)
FROM cells PIVOT (min(cell) FOR name IN (
  transaction_date, payment_method, cashier_name, transaction_amount, transaction_discount,
  customer_first_name, customer_last_name, customer_email, customer_phone, customer_city, customer_province,
  customer_loyalty_tier, customer_since, store_name, store_city, store_province, store_region, store_manager,
  sku, product_name, category, sub_category, unit_price, cost_price, supplier,
  qty, line_amount, stock_on_hand, reorder_threshold
))
