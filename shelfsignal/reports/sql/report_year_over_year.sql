-- uses: promo_rows
WITH weekly AS (
    SELECT retail_group, week_end_date, sum(dollars) AS sold, sum(promo_dollars) AS on_promo
    FROM promo_rows
    GROUP BY ALL
)
SELECT this.retail_group, this.week_end_date, this.sold::DOUBLE AS dollar_sales,
       this.on_promo::DOUBLE AS promo_dollar_sales, earlier.sold::DOUBLE AS prior_dollar_sales,
       earlier.on_promo::DOUBLE AS prior_promo_dollar_sales,
       (this.sold - earlier.sold) / nullif(earlier.sold, 0) AS growth,
       (this.on_promo - earlier.on_promo) / nullif(earlier.on_promo, 0) AS promo_growth
FROM weekly this
LEFT JOIN weekly earlier
    ON earlier.retail_group = this.retail_group AND earlier.week_end_date = this.week_end_date - 364
