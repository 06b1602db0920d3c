SELECT batch_file, Id, title, price, sales, count(*) AS copies
FROM listing_rows GROUP BY ALL HAVING count(*) > 1
