-- Month-by-zone consumption over all readings; readings without a zone form the null group.
SELECT z.zona_id, CAST(date_trunc('month', l.fecha) AS DATE) AS mes, count(*) AS total_lecturas,
       count(DISTINCT l.medidor_id) AS medidores_con_lectura, CAST(sum(l.valor) AS DECIMAL(20,2)) AS consumo_total,
       CAST(CAST((CAST(sum(l.valor) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(14,2)) AS consumo_promedio
FROM lecturas l LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
LEFT JOIN usuarios u ON m.user_id = u.user_id LEFT JOIN zonasrurales z ON u.zona_id = z.zona_id
GROUP BY 1, 2
