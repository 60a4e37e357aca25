SELECT regexp_extract(replace(bare, 'android-app://', ''), '^[^/?]*') AS host,
       regexp_extract(bare, '^[^/]*/([^?]*)', 1) AS path,
       nullif(regexp_extract(bare, '(?s)utm_source=(.*?)(&|utm_source=|$)', 1), '') AS utm_source,
       count(*) AS page_count
FROM (SELECT regexp_replace(url, 'https?://', '', 'g') AS bare FROM pages)
GROUP BY ALL
