-- Unscoped statistics by serial, owner name and zone name, 2024-03-01 00:00 to 2024-06-30 00:00.
WITH j AS (
    SELECT m.serial, u.nombre AS usuario_nombre, z.nombre_zona, l.valor
    FROM lecturas l LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
    LEFT JOIN usuarios u ON m.user_id = u.user_id
    LEFT JOIN zonasrurales z ON u.zona_id = z.zona_id
    WHERE l.fecha BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
)
SELECT serial, usuario_nombre, nombre_zona, count(*) AS total_lecturas,
       CAST(CAST((CAST(sum(valor) * 2000000 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(24,0)) * 0.000001
            AS DECIMAL(14,6)) AS consumo_promedio,
       CAST(sum(valor) AS DECIMAL(20,2)) AS consumo_total, min(valor) AS consumo_minimo, max(valor) AS consumo_maximo
FROM j GROUP BY serial, usuario_nombre, nombre_zona
