SELECT year, month, title, sum(sales) AS units
FROM ({filled}) f WHERE title <> '' GROUP BY year, month, title
