-- The header and data lines of store lists as cells, each with its file's trimmed header.
WITH content AS (
    SELECT * FROM store_file_lines
    QUALIFY line_text <> '' AND row_number() OVER (PARTITION BY feed, file_name ORDER BY line_no)
        > CASE feed WHEN 'ccl' THEN 3 WHEN 'sby' THEN 7 ELSE 0 END
), split AS (
    SELECT feed, file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c)
    ) AS cells
    FROM content
), tidied AS (
    SELECT *, [trim(c, ' ') FOR c IN cells] AS trimmed FROM split
)
SELECT *, first(trimmed) OVER (PARTITION BY feed, file_name ORDER BY line_no) AS header FROM tidied
