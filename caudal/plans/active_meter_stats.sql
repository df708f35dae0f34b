-- Active meters with owner and zone names and lifetime reading statistics.
WITH s AS (
    SELECT medidor_id, count(*) AS n, sum(valor) AS t, max(fecha) AS f FROM lecturas
    WHERE medidor_id IS NOT NULL GROUP BY medidor_id
)
SELECT m.medidor_id, m.serial, m.ubicacion, m.user_id, u.nombre AS usuario_nombre, z.nombre_zona,
       coalesce(s.n, 0) AS total_lecturas, s.f AS ultima_lectura,
       CAST(CAST((CAST(s.t * 2000000 AS HUGEINT) + s.n) // (2 * s.n) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(14,6))
         AS consumo_promedio
FROM medidores m LEFT JOIN usuarios u ON m.user_id = u.user_id
LEFT JOIN zonasrurales z ON u.zona_id = z.zona_id
LEFT JOIN s ON m.medidor_id = s.medidor_id
WHERE m.activo = true
