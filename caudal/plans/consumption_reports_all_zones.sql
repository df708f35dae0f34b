-- June 2024 (to 2024-07-01 00:00) consumption report of every zone, keyed by the zone.
WITH per_meter AS (
    SELECT medidor_id, count(*) AS n, sum(valor) AS s, min(valor) AS mn, max(valor) AS mx,
           min(fecha) AS f0, max(fecha) AS f1
    FROM lecturas WHERE fecha BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
    GROUP BY medidor_id
)
SELECT z.zona_id AS report_zona_id, p.medidor_id, m.serial, m.user_id, u.nombre AS usuario_nombre, z.nombre_zona,
       p.n AS total_lecturas,
       CAST(CAST((CAST(p.s * 200 AS HUGEINT) + p.n) // (2 * p.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2))
         AS consumo_promedio,
       CAST(p.s AS DECIMAL(20,2)) AS consumo_total, p.mn AS consumo_minimo, p.mx AS consumo_maximo,
       p.f0 AS primera_lectura, p.f1 AS ultima_lectura
FROM per_meter p JOIN medidores m ON p.medidor_id = m.medidor_id
JOIN usuarios u ON m.user_id = u.user_id JOIN zonasrurales z ON u.zona_id = z.zona_id
