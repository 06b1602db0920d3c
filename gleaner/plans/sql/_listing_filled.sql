-- The stacked rows with nulls filled and revenue.
SELECT batch_file, Fecha, coalesce(Id, '') AS Id, coalesce(title, '') AS title,
       coalesce(price, 0.0) AS price, coalesce(sales, 0) AS sales,
       coalesce(price, 0.0) * coalesce(sales, 0) AS facturacion,
       strftime(Fecha, '%Y') AS year, strftime(Fecha, '%m') AS month
FROM ({union}) u
