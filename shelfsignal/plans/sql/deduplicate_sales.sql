SELECT * FROM raw_lcl_sales
QUALIFY 1 = row_number() OVER (
    PARTITION BY upc, site_number, week_end_date
    ORDER BY loaded_at DESC, promo_year DESC, promo_year_week DESC, upc_description DESC,
             sales_amount DESC, units DESC, promo_sales DESC, promo_units DESC, unique_id DESC,
             retail_group DESC
)
