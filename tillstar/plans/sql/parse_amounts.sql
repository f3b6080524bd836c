-- uses: stripped_cells
WITH numbers AS (
  SELECT
    row_pos,
    CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE row_pos), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
      THEN try_cast(COLUMNS(* EXCLUDE row_pos) AS DOUBLE) END
  FROM (
    SELECT
      row_pos, transaction_amount, transaction_discount, unit_price, cost_price,
      qty, line_amount, stock_on_hand, reorder_threshold
    FROM stripped_cells
  )
)
SELECT
  * REPLACE (coalesce(transaction_discount, 0) AS transaction_discount),
  CASE WHEN transaction_amount < 0 THEN 'Refund' ELSE 'Sale' END AS transaction_type
FROM numbers
