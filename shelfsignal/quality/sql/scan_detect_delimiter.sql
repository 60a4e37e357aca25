WITH files AS (
    SELECT feed, file_name, count(*) AS line_count,
           coalesce(arg_min(line_text, line_no) FILTER (line_text <> ''), '') AS first_line
    FROM sales_file_lines
    WHERE feed IN ('ccl', 'pfg', 'sby') AND file_name LIKE '%.csv'
    GROUP BY ALL
), counted AS (
    SELECT *, [len(string_split(first_line, d)) FOR d IN [',', ';', chr(9), '|']] AS pieces
    FROM files
)
SELECT feed, file_name,
       ['comma', 'semicolon', 'tab', 'pipe'][list_position(pieces, list_max(pieces))] AS delimiter,
       line_count
FROM counted
