SELECT count(*) AS rows,
       count(*) FILTER (WHERE type IS NULL OR lower(trim(type)) <> 'deal brief') AS violations,
       count(*) FILTER (WHERE type IS NULL OR lower(trim(type)) <> 'deal brief') = 0 AS passed
FROM news_records
