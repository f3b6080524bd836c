-- uses: denormalized_sales_export
WITH known AS (
  SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, 'amount|discount|price|qty|stock|threshold|sale_month')),
    CASE WHEN NOT isnan(COLUMNS('amount|discount|price|qty|stock|threshold'))
      THEN COLUMNS('amount|discount|price|qty|stock|threshold') END
  FROM denormalized_sales_export
), rounded AS (
  SELECT
    *,
    CASE WHEN abs(COLUMNS('(.*(amount|discount|price|qty|stock).*)')) < 1e12
      THEN COLUMNS('(.*(amount|discount|price|qty|stock).*)')::VARCHAR::DECIMAL(18, 2) END AS 'rounded_\1'
  FROM known
)
SELECT
  *,
  coalesce(rounded_line_amount, 0) AS amount,
  transaction_date::DATE AS sale_day,
  date_trunc('month', transaction_date)::DATE AS sale_month
FROM rounded
