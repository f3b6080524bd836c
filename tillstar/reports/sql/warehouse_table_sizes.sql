-- uses: stored_keys
SELECT table_name, count(id) AS row_count, max(id) AS max_id
FROM (SELECT unnest(['customers', 'stores', 'products', 'transactions', 'sales']) AS table_name)
LEFT JOIN stored_keys USING (table_name)
GROUP BY table_name
