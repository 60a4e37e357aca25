-- uses: family_sales
-- uses: weekly_rows with located_sales = family_sales as family_weeks
-- uses: peak_rows with weekly_rows = family_weeks as family_peaks
-- uses: promo_mart with peak_rows = family_peaks as family_promo
SELECT * RENAME (upc_no AS family_upc) FROM family_promo
