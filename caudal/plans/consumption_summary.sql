-- One-row summary of the 2024 admin consumption report.
WITH per_meter AS (
    SELECT medidor_id, count(*) AS n, sum(valor) AS s
    FROM lecturas
    WHERE fecha BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
    GROUP BY medidor_id
), rep AS (
    SELECT n, s, CAST(CAST((CAST(s * 200 AS HUGEINT) + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS avg2
    FROM per_meter
)
SELECT count(*) AS total_medidores, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_lecturas,
       CAST(coalesce(sum(s), 0) AS DECIMAL(30,2)) AS consumo_total,
       CASE WHEN count(*) > 0 THEN CAST(sum(avg2) AS DOUBLE) / count(*) END AS consumo_promedio_global,
       DATE '2024-01-01' AS periodo_inicio, DATE '2024-12-31' AS periodo_fin
FROM rep
