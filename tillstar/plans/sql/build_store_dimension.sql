-- uses: keyed_lines
SELECT DISTINCT store_id, store_name, store_city, store_province, store_region, store_manager FROM keyed_lines
