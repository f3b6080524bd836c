-- uses: sale_details
SELECT * FROM sale_details WHERE customer_email <> '' AND qty > 0 AND transaction_date IS NOT NULL
