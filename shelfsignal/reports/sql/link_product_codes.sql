-- uses: sales_rows
WITH RECURSIVE codes AS (
    SELECT DISTINCT upc_no, upc_int, nullif(translate(
        trim(product, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '') AS text
    FROM sales_rows
), links (here, there) AS (
    SELECT a.upc_no, b.upc_no FROM codes a JOIN codes b USING (upc_int)
    UNION
    SELECT a.upc_no, b.upc_no FROM codes a JOIN codes b USING (text)
), reach (upc_no, relative) AS (
    SELECT DISTINCT upc_no, upc_no FROM codes
    UNION
    SELECT upc_no, there FROM reach JOIN links ON here = relative
)
SELECT upc_no, min(relative) AS family_upc, count(*) AS family_size FROM reach GROUP BY upc_no
