-- uses: sale_details
SELECT change_month, from_tier, to_tier, count(*) AS change_count, count(DISTINCT customer_email) AS shopper_count
FROM (
  SELECT
    customer_email, sale_month AS change_month, customer_loyalty_tier AS to_tier,
    lag(customer_loyalty_tier) OVER (PARTITION BY customer_email ORDER BY transaction_date, sale_id) AS from_tier
  FROM sale_details WHERE customer_email <> '' AND transaction_date IS NOT NULL
)
WHERE from_tier <> to_tier GROUP BY ALL
