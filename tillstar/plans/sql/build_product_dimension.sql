-- uses: keyed_lines
SELECT DISTINCT product_id, sku, product_name, category, sub_category, unit_price, cost_price, supplier FROM keyed_lines
