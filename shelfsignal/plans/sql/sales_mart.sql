-- uses: feed_sales
SELECT * EXCLUDE (feed) FROM feed_sales
