WITH known AS (
  SELECT table_name AS t, list(lower(column_name)) AS cols
  FROM information_schema.columns
  WHERE table_name IN ('batch_manifest', 'listing_rows', 'ledger_lines', 'column_config', 'profile_json', 'news_records')
  GROUP BY table_name),
c AS (SELECT table_name, column_name0, count(*) OVER (PARTITION BY table_name) AS n FROM column_config),
j AS (
  SELECT c.*, k.t, list_filter(c.column_name0, lambda x: NOT coalesce(list_contains(k.cols, lower(x)), false)) AS unk
  FROM c LEFT JOIN known k ON c.table_name = k.t),
s AS (
  SELECT table_name, unk,
         CASE WHEN n > 1 THEN 'duplicate'
              WHEN t IS NULL THEN 'unknown_table'
              WHEN column_name0 IS NULL OR len(column_name0) = 0 THEN 'no_columns'
              WHEN len(unk) > 0 THEN 'unknown_columns'
              ELSE 'ok' END AS status
  FROM j)
SELECT table_name, status, CASE WHEN status = 'unknown_columns' THEN unk ELSE []::VARCHAR[] END AS unknown FROM s
