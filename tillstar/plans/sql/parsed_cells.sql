-- uses: staged_cells, stripped_cells
SELECT
  row_pos, file_no, column_name, cell, stripped,
  CASE WHEN regexp_full_match(stripped, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
    THEN try_cast(stripped AS DOUBLE) END AS number
FROM (FROM staged_cells UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_pos, file_no)))))
JOIN (FROM stripped_cells UNPIVOT INCLUDE NULLS (stripped FOR column_name IN (COLUMNS(* EXCLUDE (row_pos, file_no)))))
  USING (row_pos, file_no, column_name)
