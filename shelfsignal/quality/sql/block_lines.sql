-- uses: file_cells
-- The lines of block reports, each with the date it states, if any, and the week it lies in.
WITH stated AS (
    SELECT *, try_strptime(
        if(feed = 'sby',
           regexp_extract(cells[1], 'Time:Promo Week Ending ([0-9]{6})', 1),
           replace(regexp_extract(cells[1], 'Time:Week Ending (\d\d-\d\d-\d\d)', 1), '-', '')),
        '%m%d%y'
    )::DATE AS own_date
    FROM file_cells
    WHERE feed IN ('ccl', 'pfg', 'sby')
)
SELECT *, last_value(own_date IGNORE NULLS) OVER down_the_file AS week,
       row_number() OVER down_the_file AS place,
       count(*) OVER (PARTITION BY feed, file_name) AS file_length
FROM stated
WINDOW down_the_file AS (PARTITION BY feed, file_name ORDER BY line_no)
