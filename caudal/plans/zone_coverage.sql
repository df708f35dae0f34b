-- Every zone with distinct users, their meters and those meters' readings.
SELECT z.zona_id, z.nombre_zona, z.comuna, z.region,
       count(DISTINCT u.user_id) AS total_usuarios, count(DISTINCT m.medidor_id) AS total_medidores,
       count(DISTINCT l.lectura_id) AS total_lecturas
FROM zonasrurales z LEFT JOIN usuarios u ON u.zona_id = z.zona_id
LEFT JOIN medidores m ON m.user_id = u.user_id
LEFT JOIN lecturas l ON l.medidor_id = m.medidor_id
GROUP BY z.zona_id, z.nombre_zona, z.comuna, z.region
