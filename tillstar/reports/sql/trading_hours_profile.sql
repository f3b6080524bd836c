-- uses: sale_details
SELECT
  store_name, isodow(sale_day)::INTEGER AS weekday, hour(transaction_date)::INTEGER AS hour_of_day,
  count(DISTINCT transaction_id) AS transaction_count, count(*) AS line_count, sum(amount)::DECIMAL(18, 2) AS revenue
FROM sale_details WHERE store_name IS NOT NULL AND transaction_date > sale_day GROUP BY ALL
