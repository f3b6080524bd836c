-- uses: compared_lines
SELECT min(row_pos) AS row_pos, max(row_pos) AS last_row_pos, count(*) AS copies FROM compared_lines GROUP BY content
