-- Readings with sincronizado false, oldest first, with serial and owner name.
SELECT row_number() OVER (ORDER BY l.fecha, l.lectura_id) AS rn,
       l.lectura_id, l.medidor_id, l.fecha, l.valor, l.observacion, m.serial AS medidor_serial,
       u.nombre AS usuario_nombre
FROM lecturas l LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
LEFT JOIN usuarios u ON m.user_id = u.user_id
WHERE l.sincronizado = false
