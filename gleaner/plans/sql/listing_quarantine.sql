SELECT * FROM (
  SELECT u.*,
         CASE WHEN Fecha IS NULL THEN 'no_date'
              WHEN Id IS NULL OR {blank_uid} = '' THEN 'no_seller'
              WHEN price IS NULL THEN 'no_price'
              WHEN sales IS NULL THEN 'no_sales'
              WHEN price < 0 OR sales < 0 THEN 'negative' END AS reason
  FROM ({union}) u) t
WHERE reason IS NOT NULL
