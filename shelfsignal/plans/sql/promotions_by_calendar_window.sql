-- uses: calendar_peak_rows
-- uses: promo_mart with peak_rows = calendar_peak_rows as by_calendar
SELECT * FROM by_calendar
