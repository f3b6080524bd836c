-- uses: sale_details
WITH days AS (
  SELECT store_name, sale_day, store_manager, sum(count(*)) OVER (PARTITION BY store_name, sale_day) AS lines
  FROM sale_details WHERE store_name IS NOT NULL AND store_manager <> '' AND sale_day IS NOT NULL
  GROUP BY store_name, sale_day, store_manager
  QUALIFY row_number() OVER (PARTITION BY store_name, sale_day ORDER BY count(*) DESC, store_manager) = 1
), islands AS (
  SELECT *, row_number() OVER (PARTITION BY store_name ORDER BY sale_day)
    - row_number() OVER (PARTITION BY store_name, store_manager ORDER BY sale_day) AS island
  FROM days
)
SELECT
  store_name, store_manager, min(sale_day) AS first_day, max(sale_day) AS last_day, sum(lines)::BIGINT AS line_count,
  (last_day - first_day + 1)::INTEGER AS days_in_charge,
  lag(store_manager) OVER (PARTITION BY store_name ORDER BY first_day) AS previous_manager
FROM islands GROUP BY store_name, store_manager, island
