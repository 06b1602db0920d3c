SELECT Id, revenue, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, Id) AS INTEGER) AS row_num
FROM (SELECT Id, CAST(sum(CAST(facturacion AS DECIMAL(38,10))) AS DOUBLE) AS revenue FROM ({filled}) f GROUP BY Id) r
