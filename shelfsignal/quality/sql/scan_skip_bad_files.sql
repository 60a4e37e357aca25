-- uses: store_file_cells
WITH screened AS (
    SELECT feed, file_name, count(line_no) - 1 AS lines,
           CASE
               WHEN file_name NOT LIKE '%.csv' THEN 'not_csv'
               WHEN count(line_no) = 0 THEN 'no_header'
               WHEN bool_or(list_contains(header, '') OR list_unique(header) < len(header))
                   THEN 'bad_header'
               WHEN bool_or(len(cells) > len(header)) THEN 'ragged'
               ELSE 'ok'
           END AS status
    FROM (SELECT DISTINCT feed, file_name FROM store_file_lines)
    LEFT JOIN store_file_cells USING (feed, file_name)
    GROUP BY feed, file_name
)
SELECT feed, file_name, status, if(status = 'ok', lines, NULL) AS data_lines FROM screened
