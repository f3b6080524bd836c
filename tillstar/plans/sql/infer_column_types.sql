-- uses: parsed_cells
SELECT
  column_name,
  CASE
    WHEN bool_and(regexp_full_match(stripped, '[+-]?\d+') AND try_cast(stripped AS BIGINT) IS NOT NULL) THEN 'integer'
    WHEN bool_and(cell IS NULL OR number IS NOT NULL) THEN 'float'
    WHEN bool_and(cell IS NOT NULL AND lower(cell) IN ('true', 'false')) THEN 'boolean'
    ELSE 'text'
  END AS inferred_type,
  inferred_type = 'text' AS is_text,
  count(*) - count(cell) AS missing_cells,
  count(number) AS number_cells
FROM parsed_cells GROUP BY column_name
