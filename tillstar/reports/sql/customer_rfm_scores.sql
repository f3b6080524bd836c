-- uses: shopper_measures
SELECT
  *,
  ceil(5 * count(*) OVER (ORDER BY recency_days DESC) / count(*) OVER ())::INTEGER AS r_score,
  ceil(5 * count(*) OVER (ORDER BY frequency) / count(*) OVER ())::INTEGER AS f_score,
  ceil(5 * count(*) OVER (ORDER BY monetary) / count(*) OVER ())::INTEGER AS m_score
FROM shopper_measures
