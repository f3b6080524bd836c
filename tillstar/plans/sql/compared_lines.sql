-- uses: parsed_cells
SELECT row_pos, list(
  CASE WHEN number IS NOT NULL AND regexp_matches(column_name, 'amount|discount|price|qty|stock|threshold')
    THEN 'number ' || (number + 0.0) ELSE 'text ' || cell END
  ORDER BY column_name
) AS content
FROM parsed_cells GROUP BY row_pos
