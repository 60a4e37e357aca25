SELECT nullif(product, '') AS pm_product, nullif(upc, '') AS pm_upc,
       nullif(vendor, '') AS pm_vendor, nullif(brand, '') AS pm_brand,
       nullif(category, '') AS pm_category, nullif(subcategory, '') AS pm_subcategory,
       nullif(item_unit, '') AS pm_item_unit, pack_qty AS pm_pack_qty
FROM product_master
