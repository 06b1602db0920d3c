WITH r AS (SELECT * FROM listing_rows),
per_file AS (
  SELECT batch_file, count(*) AS rows,
         count(*) FILTER (WHERE Id IS NULL) AS null_id,
         count(*) FILTER (WHERE Id IS NOT NULL AND {blank_id} = '') AS empty_id,
         count(*) FILTER (WHERE title IS NULL) AS null_title,
         count(*) FILTER (WHERE title IS NOT NULL AND {blank_title} = '') AS blank_title,
         count(*) FILTER (WHERE price IS NULL) AS null_price,
         count(*) FILTER (WHERE sales IS NULL) AS null_sales,
         count(*) FILTER (WHERE sales < 0) AS negative_sales
  FROM r GROUP BY batch_file),
distinct_rows AS (SELECT batch_file, count(*) AS d FROM (SELECT DISTINCT * FROM r) GROUP BY batch_file)
SELECT m.batch_file, try_strptime(m.batch_date, '%Y%m%d')::DATE AS batch_date,
       coalesce(p.rows, 0) AS rows, coalesce(p.null_id, 0) AS null_id, coalesce(p.empty_id, 0) AS empty_id,
       coalesce(p.null_title, 0) AS null_title, coalesce(p.blank_title, 0) AS blank_title,
       coalesce(p.null_price, 0) AS null_price, coalesce(p.null_sales, 0) AS null_sales,
       coalesce(p.negative_sales, 0) AS negative_sales, coalesce(p.rows - d.d, 0) AS repeated
FROM batch_manifest m LEFT JOIN per_file p USING (batch_file) LEFT JOIN distinct_rows d USING (batch_file)
