-- uses: baseline_units
-- uses: promo_rows
SELECT p.retail_group, p.banner, p.upc_no, count(*) AS promo_weeks,
       sum(max_price_14w::DECIMAL(24, 2) * unit_sales - dollars)::DOUBLE AS markdown_dollars,
       sum(unit_sales - b.baseline_units) AS incremental_units,
       sum(dollars - b.baseline_units * max_price_14w) AS incremental_dollars,
       incremental_dollars / nullif(markdown_dollars, 0) AS return_on_markdown
FROM promo_rows p
JOIN baseline_units b
    ON b.retail_group = p.retail_group AND b.banner IS NOT DISTINCT FROM p.banner
    AND b.upc_no = p.upc_no
WHERE promoted
GROUP BY p.retail_group, p.banner, p.upc_no
