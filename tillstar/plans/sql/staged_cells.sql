SELECT
  row_pos,
  file_no,
  CASE WHEN COLUMNS(* EXCLUDE (row_pos, file_no)) NOT IN (
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A',
    '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
  ) THEN COLUMNS(* EXCLUDE (row_pos, file_no)) END
FROM raw_sales
