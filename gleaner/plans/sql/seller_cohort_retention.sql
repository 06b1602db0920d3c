WITH f AS (SELECT Id, date_trunc('month', Fecha)::DATE AS month, facturacion FROM ({filled}) x WHERE Fecha IS NOT NULL AND Id <> ''),
     c AS (SELECT Id, min(month) AS cohort FROM f GROUP BY Id),
     s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort),
     calendar AS (SELECT cohort, size, unnest(generate_series(cohort, (SELECT max(month) FROM f), INTERVAL 1 MONTH))::DATE AS month FROM s),
     a AS (SELECT cohort, month, count(DISTINCT Id) AS active, CAST(sum(CAST(facturacion AS DECIMAL(38,10))) AS DOUBLE) AS revenue
           FROM f JOIN c USING (Id) GROUP BY cohort, month)
SELECT cohort, month, size, coalesce(active, 0) AS active, coalesce(active, 0) / size AS retention, coalesce(revenue, 0.0) AS revenue
FROM calendar LEFT JOIN a USING (cohort, month)
