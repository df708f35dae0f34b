-- Per-day readings, consumption and unresolved alerts over both tables.
WITH r AS (SELECT CAST(fecha AS DATE) AS dia, count(*) AS l, sum(valor) AS v FROM lecturas GROUP BY 1),
     a AS (SELECT CAST(fecha AS DATE) AS dia, count(*) FILTER (WHERE resuelta = false) AS n FROM alertas GROUP BY 1)
SELECT coalesce(r.dia, a.dia) AS dia, coalesce(r.l, 0) AS lecturas_dia,
       CAST(coalesce(r.v, 0) AS DECIMAL(20,2)) AS consumo_dia, coalesce(a.n, 0) AS alertas_dia
FROM r FULL OUTER JOIN a ON r.dia = a.dia
