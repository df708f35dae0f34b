-- 2024 statistics of every stored meter; zeros and nulls without readings.
WITH s AS (
    SELECT medidor_id, count(*) AS n, sum(valor) AS t, min(valor) AS mn, max(valor) AS mx
    FROM lecturas WHERE fecha BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
    GROUP BY medidor_id
)
SELECT m.medidor_id, coalesce(s.n, 0) AS total_lecturas,
       CAST(CAST((CAST(s.t * 2000000 AS HUGEINT) + s.n) // (2 * s.n) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(14,6))
         AS consumo_promedio,
       s.mn AS consumo_minimo, s.mx AS consumo_maximo, CAST(s.t AS DECIMAL(20,2)) AS total_consumo
FROM (SELECT DISTINCT medidor_id FROM medidores) m LEFT JOIN s ON m.medidor_id = s.medidor_id
