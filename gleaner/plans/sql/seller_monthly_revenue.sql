SELECT year, month, Id, revenue,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST, Id) AS INTEGER) AS month_rank
FROM (SELECT year, month, Id, CAST(sum(CAST(facturacion AS DECIMAL(38,10))) AS DOUBLE) AS revenue FROM ({filled}) f GROUP BY year, month, Id) m
