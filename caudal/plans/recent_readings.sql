-- Reader 200's five newest readings with serial and owner name.
SELECT l.lectura_id, l.valor, l.fecha, l.observacion, m.serial AS medidor_serial, u.nombre AS usuario_nombre
FROM lecturas l JOIN medidores m ON l.medidor_id = m.medidor_id AND m.user_id = 200
LEFT JOIN usuarios u ON m.user_id = u.user_id
ORDER BY l.fecha DESC, l.lectura_id DESC LIMIT 5
