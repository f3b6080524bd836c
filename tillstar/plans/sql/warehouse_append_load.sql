-- uses: stored_keys, built_keys
SELECT
  table_name,
  count(stored_keys.id) AS rows_before,
  count(built_keys.id) AS rows_appended,
  rows_before + rows_appended AS rows_after,
  count(*) FILTER (stored_keys.id = built_keys.id) AS repeated_ids
FROM stored_keys FULL JOIN built_keys USING (table_name, id) GROUP BY table_name
