-- uses: stored_members, built_members
SELECT
  dimension, stored_members.id AS old_id, built_members.id AS new_id,
  CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'dropped' ELSE 'kept' END AS status
FROM stored_members FULL JOIN built_members USING (dimension, member)
WHERE dimension <> 'transactions'
