WITH named AS (
  SELECT *, lower(customer_first_name || ' ' || customer_last_name) AS name
  FROM dim_customers
  WHERE customer_city <> '' AND COLUMNS(['customer_first_name', 'customer_last_name']) NOT IN ('', 'unknown')
), pairs AS (
  -- DuckDB counts edits in bytes, so each pair is first respelled with one-byte characters.
  SELECT
    a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.name AS name_a, b.name AS name_b,
    array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
    array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
  FROM named a JOIN named b USING (customer_city, customer_since) WHERE a.customer_id < b.customer_id
)
SELECT
  customer_id_a, customer_id_b,
  levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes))::INTEGER AS distance
FROM pairs WHERE distance IN (1, 2)
