WITH m AS (
  SELECT batch_file, try_strptime(batch_date, '%Y%m%d')::DATE AS d, landed_at
  FROM batch_manifest WHERE try_strptime(batch_date, '%Y%m%d') IS NOT NULL)
SELECT f.batch_file, f.d AS batch_date, f.landed_at, count(*) AS newer_landed,
       CAST(floor((epoch_us(f.landed_at) - epoch_us(f.d::TIMESTAMP)) / 86400000000.0) AS INTEGER) AS lag_days
FROM m f JOIN m g ON g.d > f.d AND g.landed_at < f.landed_at
GROUP BY f.batch_file, f.d, f.landed_at
