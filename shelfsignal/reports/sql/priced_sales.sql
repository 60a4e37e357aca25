-- uses: sales_rows
SELECT * FROM sales_rows WHERE week_end_date IS NOT NULL AND dollars > 0 AND unit_sales > 0
