-- uses: sale_details
WITH daily AS (
  SELECT store_region, sale_day, sum(amount)::DECIMAL(18, 2) AS revenue
  FROM sale_details WHERE store_region IS NOT NULL AND sale_day IS NOT NULL GROUP BY ALL
), centred AS (
  SELECT *, median(revenue::DECIMAL(24, 4)) OVER (PARTITION BY store_region, isodow(sale_day)) AS usual_revenue
  FROM daily
), scaled AS (
  SELECT
    *,
    median(abs(revenue - usual_revenue)::DECIMAL(24, 4)) OVER (PARTITION BY store_region, isodow(sale_day)) AS spread
  FROM centred
)
SELECT *, (revenue - usual_revenue) / spread AS score
FROM scaled WHERE spread > 0 AND abs(revenue - usual_revenue) > 5 * spread
