SELECT bukrs, belnr, gjahr, buzei, count(*) AS copies, list_sort(list(line_id)) AS line_ids,
       count(DISTINCT (number, not_show, hkont, shkzg, dmbtr, waers, sgtxt, budat)) = 1 AS identical
FROM ledger_lines GROUP BY bukrs, belnr, gjahr, buzei HAVING count(*) > 1
