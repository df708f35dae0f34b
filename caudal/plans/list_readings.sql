-- Reader 200's readings from 2024-06-01 00:00 to 2024-06-30 00:00, newest first, 20 per page.
SELECT row_number() OVER (ORDER BY l.fecha DESC, l.lectura_id DESC) AS rn,
       (row_number() OVER (ORDER BY l.fecha DESC, l.lectura_id DESC) - 1) // 20 + 1 AS page,
       l.lectura_id, l.medidor_id, l.fecha, l.valor, l.observacion, l.latitud, l.longitud, l.sincronizado,
       l.created_at, l.updated_at, m.serial AS medidor_serial, u.nombre AS usuario_nombre
FROM lecturas l JOIN medidores m ON l.medidor_id = m.medidor_id AND m.user_id = 200
LEFT JOIN usuarios u ON m.user_id = u.user_id
WHERE l.fecha BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
