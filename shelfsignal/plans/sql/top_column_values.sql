SELECT upc, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, upc) AS value_rank
FROM raw_lcl_sales
GROUP BY upc
QUALIFY value_rank <= 50
