-- uses: sale_details
WITH weighted AS (
  SELECT
    sale_id, transaction_id, rounded_line_amount,
    (greatest(amount, 0) * 100)::HUGEINT AS weight,
    (greatest(rounded_transaction_discount, 0) * 100)::HUGEINT AS discount,
    nullif(sum(weight) OVER (PARTITION BY transaction_id), 0) AS total_weight
  FROM sale_details
), shared AS (
  SELECT
    *,
    discount * weight // total_weight AS whole,
    row_number() OVER (PARTITION BY transaction_id ORDER BY discount * weight % total_weight DESC, sale_id)
      <= discount - sum(whole) OVER (PARTITION BY transaction_id) AS gets_extra
  FROM weighted
)
SELECT
  sale_id, transaction_id,
  (coalesce(whole + gets_extra::INTEGER, 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS discount_share,
  (rounded_line_amount - discount_share)::DECIMAL(18, 2) AS net_amount
FROM shared
