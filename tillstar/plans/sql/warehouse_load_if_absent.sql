-- uses: stored_keys, built_keys
SELECT table_name, 'refused' AS outcome, count(*) AS row_count
FROM stored_keys WHERE table_name IN ('stores', 'products') GROUP BY table_name
UNION ALL
SELECT table_name, 'written', count(*)
FROM built_keys WHERE table_name NOT IN ('stores', 'products') GROUP BY table_name
