-- uses: upload_records
WITH required AS (
  SELECT list(column_name) AS names FROM (DESCRIBE SELECT * EXCLUDE (row_pos, file_no) FROM raw_sales)
), findings AS (
  SELECT
    upload_id,
    list_sort(list_filter(names, lambda name: name NOT IN header)) AS missing_columns,
    list_filter(header, lambda name: name NOT IN names) AS extra_columns,
    len(records) AS record_count,
    len(list_filter(records, lambda record: len(record) < len(header))) AS short_records,
    len(list_filter(records, lambda record: len(record) > len(header))) AS long_records
  FROM (SELECT *, (FROM required) AS names FROM upload_records) WHERE NOT is_open AND header IS NOT NULL
)
SELECT
  upload_id,
  CASE
    WHEN is_open THEN 'open_quote'
    WHEN header IS NULL THEN 'empty'
    WHEN long_records > 0 THEN 'long_record'
    WHEN len(missing_columns) > 0 THEN 'missing_columns'
    ELSE 'ok'
  END AS verdict,
  findings.* EXCLUDE upload_id
FROM upload_records LEFT JOIN findings USING (upload_id)
