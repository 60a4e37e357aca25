-- uses: block_lines
SELECT feed, file_name, line_no, cells[1] AS marker_text, own_date IS NOT NULL AS is_valid,
       week AS week_end_date,
       coalesce(lead(place) OVER (PARTITION BY feed, file_name ORDER BY place) - 1, file_length)
           - place AS lines_below
FROM block_lines
WHERE contains(cells[1], if(feed = 'sby', 'Time:Promo Week Ending', 'Time:Week Ending'))
