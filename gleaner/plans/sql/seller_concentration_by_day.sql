WITH s AS (
  SELECT Fecha, Id, count(*) AS rows, CAST(sum(CAST(facturacion AS DECIMAL(38,10))) AS DOUBLE) AS revenue
  FROM ({filled}) f GROUP BY Fecha, Id),
d AS (
  SELECT Fecha, sum(rows) AS rows, sum(revenue) AS revenue, count(*) AS sellers,
         arg_max(Id, (rows, revenue, Id)) AS top_id, max(rows) AS top_rows,
         arg_max(revenue, (rows, revenue, Id)) AS top_revenue
  FROM s GROUP BY Fecha)
SELECT Fecha, rows, revenue, sellers, top_id, top_rows, top_rows / rows AS top_row_share,
       CASE WHEN revenue <> 0 THEN top_revenue / revenue END AS top_revenue_share
FROM d
