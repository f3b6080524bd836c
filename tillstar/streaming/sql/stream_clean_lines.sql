-- uses: clean_sales_lines
SELECT * EXCLUDE row_pos FROM clean_sales_lines
