-- 2024 consumption per zone of the owners' meters (admin).
SELECT z.zona_id, z.nombre_zona, z.comuna, z.region, count(*) AS total_lecturas,
       CAST(CAST((CAST(sum(l.valor) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(14,2)) AS consumo_promedio,
       CAST(sum(l.valor) AS DECIMAL(20,2)) AS consumo_total
FROM lecturas l JOIN medidores m ON l.medidor_id = m.medidor_id
JOIN usuarios u ON m.user_id = u.user_id JOIN zonasrurales z ON u.zona_id = z.zona_id
WHERE l.fecha BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
GROUP BY z.zona_id, z.nombre_zona, z.comuna, z.region
