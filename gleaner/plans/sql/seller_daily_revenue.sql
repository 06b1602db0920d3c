SELECT Fecha, Id, CAST(sum(CAST(facturacion AS DECIMAL(38,10))) AS DOUBLE) AS revenue, sum(sales) AS units, count(*) AS lines
FROM ({filled}) f GROUP BY Fecha, Id
