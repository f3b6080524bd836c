WITH texts AS (
  SELECT upload_id, regexp_replace(content, '^\x{FEFF}', '') AS text FROM uploads
), tokenized AS (
  -- A token is a field with the comma or line end after it.
  SELECT *, regexp_extract_all(
    text, '(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)(?:,|\n|\z)'
  ) AS tokens
  FROM (SELECT upload_id, text || chr(13) || chr(10) AS text FROM texts)
), fields AS (
  SELECT
    upload_id, place,
    count(*) FILTER (ends_with(token, chr(10))) OVER (
      PARTITION BY upload_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS line,
    regexp_replace(token, '(,|\r?\n)\z', '') AS field,
    regexp_extract(field, '(?s)^(?:"((?:[^"]|"")*)")?(.*)', ['quoted', 'plain']) AS parts
  FROM (SELECT upload_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenized)
), records AS (
  SELECT upload_id, line, list(replace(parts.quoted, '""', '"') || parts.plain ORDER BY place) AS record
  FROM fields GROUP BY ALL HAVING count(*) > 1 OR NOT regexp_full_match(min(field), '[ \t]*')
)
SELECT upload_id, array_to_string(tokens, '') <> text AS is_open, all_records[1] AS header, all_records[2:] AS records
FROM tokenized
LEFT JOIN (SELECT upload_id, list(record ORDER BY line) AS all_records FROM records GROUP BY ALL) USING (upload_id)
