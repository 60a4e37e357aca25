-- uses: file_cells
SELECT cells[1] AS promo_year, cells[2] AS promo_year_week, cells[3] AS week_end_date,
       cells[4] AS upc_description, cells[5] AS upc, cells[6] AS site_number,
       cells[7] AS sales_amount, cells[8] AS units, cells[9] AS promo_sales,
       cells[10] AS promo_units,
       'lcl|' || upc || '|' || site_number || '|' || week_end_date AS unique_id,
       'Lorncliff' AS retail_group, file_name, line_no
FROM file_cells
WHERE feed = 'lcl' AND NOT is_first AND site_number || upc_description || upc IS NOT NULL
  AND (sales_amount = '0' AND units = '0') IS NOT TRUE
