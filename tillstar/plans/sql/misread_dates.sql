-- uses: stripped_cells, parse_mixed_dates
WITH dated AS (
  SELECT
    row_pos,
    raw_sales.transaction_date AS spelled,
    parse_mixed_dates.transaction_date::DATE AS read_as,
    try_strptime(
      regexp_extract(stripped_cells.transaction_date, '^\d\d?[/-]\d\d?[/-]\d{4}'), ['%m/%d/%Y', '%m-%d-%Y']
    )::DATE AS probably_meant,
    DATE '1970-01-01' + floor(median(read_as - DATE '1970-01-01') OVER (PARTITION BY (rank - 1) // 128))::INTEGER
      AS neighbours_day
  FROM (SELECT *, row_number() OVER (ORDER BY row_pos) AS rank FROM raw_sales) AS raw_sales
  JOIN stripped_cells USING (row_pos) JOIN parse_mixed_dates USING (row_pos)
)
FROM dated WHERE abs(read_as - neighbours_day) > 10 AND abs(probably_meant - neighbours_day) <= 10
