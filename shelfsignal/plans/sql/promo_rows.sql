-- uses: promo_mart
-- The promotion rows with exact amounts to sum, and a flag that is never null.
SELECT *, coalesce(is_promo_week, false) AS promoted,
       coalesce(dollar_sales::DECIMAL(18, 2), 0) AS dollars,
       if(promoted, dollars, 0) AS promo_dollars,
       if(promoted AND dollars > 0 AND pct_off IS NOT NULL, dollars, 0) AS depth_weight
FROM promo_mart
