SELECT product_id, sku, product_name, unit_price, supplier FROM dim_products ANTI JOIN fact_sales USING (product_id)
