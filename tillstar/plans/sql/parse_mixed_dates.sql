-- uses: stripped_cells
WITH texts AS (
  SELECT
    spelled,
    unnest(regexp_extract(
      spelled, '^(.*?)(?:([ T])((?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?))?$', ['dated', 'mark', 'clock']
    ))
  FROM (SELECT transaction_date AS spelled FROM stripped_cells UNION SELECT customer_since FROM stripped_cells)
), midnights AS (
  SELECT spelled, clock, CASE
    WHEN regexp_full_match(dated, '\d{4}-\d\d?-\d\d?') THEN try_strptime(dated, '%Y-%m-%d')
    WHEN mark = 'T' THEN NULL
    WHEN regexp_full_match(dated, '\d{4}/\d\d?/\d\d?') THEN try_strptime(dated, '%Y/%m/%d')
    WHEN regexp_full_match(spelled, '\d{8}') THEN try_strptime(dated, '%Y%m%d')
    WHEN regexp_full_match(dated, '\d\d?[/.-]\d\d?[/.-]\d{4}')
      THEN try_strptime(dated, ['%d/%m/%Y', '%d-%m-%Y', '%d.%m.%Y', '%m/%d/%Y', '%m-%d-%Y'])
    WHEN regexp_full_match(dated, '(\d\d? [A-Za-z]+ |\d\d?-[A-Za-z]{3}-|[A-Za-z]+ \d\d?, )\d{4}')
      THEN try_strptime(dated, ['%d %b %Y', '%d %B %Y', '%d-%b-%Y', '%b %d, %Y', '%B %d, %Y'])
    WHEN regexp_full_match(dated, '\d\d?/\d\d?/\d\d') THEN try_strptime(dated, '%d/%m/%y')
  END AS midnight
  FROM texts
), moments AS (
  SELECT spelled, midnight::DATE + coalesce(nullif(clock, ''), '0:00')::TIME AS moment
  FROM midnights WHERE year(midnight) > 0
)
SELECT row_pos, sold.moment AS transaction_date, joined.moment AS customer_since
FROM stripped_cells
LEFT JOIN moments sold ON sold.spelled = transaction_date
LEFT JOIN moments joined ON joined.spelled = customer_since
