-- Admin per-day figures since 2024-12-01 00:00, latest 15 days with data.
SELECT CAST(fecha AS DATE) AS fecha, count(*) AS total_lecturas,
       CAST(CAST((CAST(sum(valor) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(14,2)) AS consumo_promedio,
       CAST(sum(valor) AS DECIMAL(20,2)) AS consumo_total
FROM lecturas WHERE fecha >= TIMESTAMP '2024-12-01 00:00:00'
GROUP BY 1 ORDER BY 1 DESC LIMIT 15
