-- Meter 100's whole history for an admin, newest first, 20 per page.
SELECT row_number() OVER w AS rn, (row_number() OVER w - 1) // 20 + 1 AS page,
       l.lectura_id, l.fecha, l.valor, l.observacion, l.sincronizado, m.serial AS medidor_serial,
       u.nombre AS usuario_nombre
FROM lecturas l LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
LEFT JOIN usuarios u ON m.user_id = u.user_id
WHERE l.medidor_id = 100
WINDOW w AS (ORDER BY l.fecha DESC, l.lectura_id DESC)
