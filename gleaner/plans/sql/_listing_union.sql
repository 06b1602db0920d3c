-- Listing rows stacked by column name and stamped with their batch date.
SELECT l.batch_file,
       try_strptime(m.batch_date, '%Y%m%d')::DATE AS Fecha,
       CASE WHEN m.batch_file IS NULL OR list_contains(list_transform(m.columns, lambda x: lower(x)), 'id') THEN l.Id END AS Id,
       CASE WHEN m.batch_file IS NULL OR list_contains(list_transform(m.columns, lambda x: lower(x)), 'title') THEN l.title END AS title,
       CASE WHEN m.batch_file IS NULL OR list_contains(list_transform(m.columns, lambda x: lower(x)), 'price') THEN l.price END AS price,
       CASE WHEN m.batch_file IS NULL OR list_contains(list_transform(m.columns, lambda x: lower(x)), 'sales') THEN l.sales END AS sales
FROM listing_rows l LEFT JOIN batch_manifest m ON l.batch_file = m.batch_file
