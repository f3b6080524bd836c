-- uses: validate_uploads
WITH missing AS (
  SELECT upload_id, unnest(missing_columns) AS missing_column FROM validate_uploads
), extra AS (
  SELECT upload_id, unnest(extra_columns) AS name FROM validate_uploads
), compared AS (
  SELECT
    *,
    replace(missing_column, '_', '') AS wanted,
    levenshtein(wanted, regexp_replace(lower(name), '[^a-z0-9]', '', 'g')) AS edits
  FROM missing LEFT JOIN extra USING (upload_id)
)
SELECT
  upload_id, missing_column,
  first(name ORDER BY edits, name) FILTER (edits <= 3 AND 2 * edits <= length(wanted)) AS probably_named
FROM compared GROUP BY ALL
