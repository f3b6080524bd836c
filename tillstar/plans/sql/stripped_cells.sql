-- uses: staged_cells
SELECT
  row_pos,
  file_no,
  regexp_replace(COLUMNS(* EXCLUDE (row_pos, file_no)), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
FROM staged_cells
