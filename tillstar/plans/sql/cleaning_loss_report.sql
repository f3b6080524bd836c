-- uses: parsed_cells, parse_mixed_dates
WITH checked AS (
  SELECT *, CASE
    WHEN column_name = 'transaction_date' THEN transaction_date IS NULL
    WHEN column_name = 'customer_since' THEN customer_since IS NULL
    WHEN regexp_matches(column_name, 'amount|discount|price|qty|stock|threshold') THEN number IS NULL
    ELSE cell IS NULL
  END AS lost
  FROM parsed_cells JOIN parse_mixed_dates USING (row_pos)
)
SELECT
  file_no, column_name,
  count(*) AS cell_count,
  count(*) FILTER (cell IS NULL) AS missing_cells,
  count(*) FILTER (cell <> stripped) AS padded_cells,
  count(cell) FILTER (lost) AS unreadable_cells,
  count(*) FILTER (lost AND column_name IN (
    'customer_first_name', 'customer_last_name', 'customer_loyalty_tier', 'transaction_discount'
  )) AS defaulted_cells
FROM checked GROUP BY ALL
