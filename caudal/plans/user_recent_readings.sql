-- User 100's readings since 2024-12-01 00:00 with serial and location, newest first.
SELECT row_number() OVER (ORDER BY l.fecha DESC, l.lectura_id DESC) AS rn,
       l.lectura_id, l.medidor_id, l.fecha, l.valor, l.observacion, m.serial AS medidor_serial, m.ubicacion
FROM lecturas l JOIN medidores m ON l.medidor_id = m.medidor_id AND m.user_id = 100
WHERE l.fecha >= TIMESTAMP '2024-12-01 00:00:00'
