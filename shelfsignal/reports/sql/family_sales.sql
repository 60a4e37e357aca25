-- uses: located_sales
-- uses: product_dimension
-- The sales under the least code of their number, or of a chain of relaunches.
WITH RECURSIVE lives AS (
    SELECT upc_int, min(upc_no) AS code, min(end_week) AS launched, max(end_week) AS ended
    FROM sales_rows LEFT JOIN business_weeks ON end_week = week_end_date
    GROUP BY upc_int
), packs AS (
    SELECT upc_int, item_size, item_unit, pack_qty
    FROM product_dimension
    WHERE item_size IS NOT NULL AND item_unit IS NOT NULL AND pack_qty IS NOT NULL
    GROUP BY upc_int, item_size, item_unit, pack_qty
    QUALIFY count(*) OVER (PARTITION BY upc_int) = 1
), described AS (
    SELECT DISTINCT code, launched, ended, (item_size, item_unit, pack_qty, translate(
        trim(product, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )) AS item
    FROM sales_rows JOIN lives USING (upc_int) JOIN packs USING (upc_int)
    WHERE trim(product, ' ') <> ''
), followed AS (
    SELECT DISTINCT a.code AS older, b.code AS newer
    FROM described a JOIN described b ON a.item = b.item AND a.ended < b.launched
    WHERE NOT EXISTS (
        SELECT 1 FROM described c
        WHERE c.item = a.item AND c.code NOT IN (a.code, b.code) AND (
            c.launched IN (a.launched, b.launched)
            OR c.launched < b.launched AND (c.ended, c.code) > (a.ended, a.code)
        )
    )
), relaunches AS (
    SELECT * FROM followed
    QUALIFY count(*) OVER (PARTITION BY older) = 1 AND count(*) OVER (PARTITION BY newer) = 1
), reach (upc_int, relative) AS (
    SELECT upc_int, code FROM lives
    UNION
    SELECT upc_int, if(relative = older, newer, older)
    FROM reach JOIN relaunches ON relative IN (older, newer)
)
SELECT * REPLACE (coalesce(family_upc, upc_no) AS upc_no)
FROM located_sales
LEFT JOIN (SELECT upc_int, min(relative) AS family_upc FROM reach GROUP BY upc_int) USING (upc_int)
