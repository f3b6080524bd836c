-- uses: sale_details
WITH calendar AS (
  SELECT store_region, unnest(generate_series(DATE '2022-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS sale_day
  FROM (SELECT DISTINCT store_region FROM dim_stores WHERE store_region IS NOT NULL)
), daily AS (
  SELECT store_region, sale_day, count(sale_id) AS line_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
  FROM calendar LEFT JOIN sale_details USING (store_region, sale_day) GROUP BY ALL
)
SELECT
  *,
  (sum(revenue) OVER (PARTITION BY store_region ORDER BY sale_day ROWS 6 PRECEDING))::DECIMAL(18, 2) AS revenue_7d,
  (sum(revenue) OVER (PARTITION BY store_region ORDER BY sale_day ROWS 27 PRECEDING))::DECIMAL(18, 2) AS revenue_28d
FROM daily
