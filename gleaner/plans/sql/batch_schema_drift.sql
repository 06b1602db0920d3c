WITH m AS (SELECT try_strptime(batch_date, '%Y%m%d')::DATE AS batch_date, list_distinct(columns) AS cols FROM batch_manifest),
     names AS (SELECT DISTINCT unnest(columns) AS column_name FROM batch_manifest)
SELECT m.batch_date, n.column_name, count(*) AS files,
       count(*) FILTER (WHERE list_contains(m.cols, n.column_name)) AS with_column
FROM m, names n GROUP BY m.batch_date, n.column_name
