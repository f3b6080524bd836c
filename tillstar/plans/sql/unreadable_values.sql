-- uses: parsed_cells, parse_mixed_dates
SELECT
  column_name, regexp_replace(stripped, '\d+', '9', 'g') AS shape,
  count(*) AS cell_count, min(row_pos) AS first_row_pos, arg_min(cell, row_pos) AS example
FROM parsed_cells JOIN parse_mixed_dates USING (row_pos)
WHERE cell IS NOT NULL AND CASE
  WHEN column_name = 'transaction_date' THEN transaction_date IS NULL
  WHEN column_name = 'customer_since' THEN customer_since IS NULL
  ELSE number IS NULL AND regexp_matches(column_name, 'amount|discount|price|qty|stock|threshold')
END
GROUP BY ALL
