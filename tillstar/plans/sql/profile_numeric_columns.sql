-- uses: parsed_cells, infer_column_types
SELECT
  column_name,
  count(finite) AS value_count, avg(finite) AS mean, stddev_samp(finite) AS std_dev, min(finite) AS min_value,
  quantile_cont(finite, 0.25) AS p25, quantile_cont(finite, 0.5) AS p50, quantile_cont(finite, 0.75) AS p75,
  max(finite) AS max_value
FROM (SELECT column_name, CASE WHEN isfinite(number) THEN number END AS finite FROM parsed_cells)
JOIN infer_column_types USING (column_name)
WHERE inferred_type IN ('integer', 'float')
GROUP BY column_name
