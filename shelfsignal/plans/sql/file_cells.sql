-- uses: scan_detect_delimiter
-- The lines of all CSV sales files, each split into a list of cells.
WITH delimited AS (
    SELECT sales_file_lines.*,
           line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_first,
           CASE delimiter WHEN 'semicolon' THEN ';' WHEN 'tab' THEN chr(9) WHEN 'pipe' THEN '|'
               ELSE ',' END AS d
    FROM sales_file_lines LEFT JOIN scan_detect_delimiter USING (feed, file_name)
    WHERE file_name LIKE '%.csv'
)
SELECT feed, file_name, line_no, is_first,
       list_transform(
           regexp_extract_all(line_text || d, '("(?:[^"]|"")*"|[^' || d || ']*)[' || d || ']', 1),
           lambda c: nullif(if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c), '')
       ) AS cells
FROM delimited
