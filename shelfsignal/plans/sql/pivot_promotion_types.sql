-- uses: stage_fcl_sales
SELECT upc_no, week_end_date,
       coalesce(sum(unit_sales) FILTER (promo_type = 'Regular'), 0)::BIGINT AS regular,
       coalesce(sum(unit_sales) FILTER (promo_type = 'Flyer'), 0)::BIGINT AS flyer,
       coalesce(sum(unit_sales) FILTER (promo_type = 'Price Cut'), 0)::BIGINT AS price_cut,
       coalesce(sum(unit_sales) FILTER (promo_type = 'Member''s Deal'), 0)::BIGINT AS members_deal,
       coalesce(sum(unit_sales) FILTER (promo_type = 'Clearance'), 0)::BIGINT AS clearance
FROM stage_fcl_sales
GROUP BY ALL
