-- uses: line_members
SELECT
  *,
  (sum(revenue) OVER (PARTITION BY sale_month ORDER BY file_no))::DECIMAL(18, 2) AS revenue_to_date,
  file_no > min(file_no) OVER (PARTITION BY sale_month) AS is_restatement
FROM (
  SELECT
    date_trunc('month', transaction_date)::DATE AS sale_month, file_no,
    count(*) AS line_count, sum(amount)::DECIMAL(18, 2) AS revenue
  FROM line_members GROUP BY ALL
)
