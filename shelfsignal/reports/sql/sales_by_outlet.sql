-- uses: located_sales
-- Makes each store a banner of its own, so that the promotion rules apply store by store.
SELECT * REPLACE ({'name': banner, 'store': unique_store_id} AS banner) FROM located_sales
