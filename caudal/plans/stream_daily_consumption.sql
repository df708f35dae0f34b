-- Per-day counts and consumption over all readings.
SELECT CAST(fecha AS DATE) AS fecha, count(*) AS total_lecturas, CAST(sum(valor) AS DECIMAL(20,2)) AS consumo_total,
       CAST(CAST((CAST(sum(valor) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(14,2)) AS consumo_promedio
FROM lecturas GROUP BY 1
