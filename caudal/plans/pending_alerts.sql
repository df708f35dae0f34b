-- Reader 200's unresolved alerts, oldest first.
SELECT row_number() OVER (ORDER BY a.fecha, a.alerta_id) AS rn,
       a.alerta_id, a.lectura_id, a.tipo, a.mensaje, a.fecha, l.valor AS lectura_valor,
       m.serial AS medidor_serial, u.nombre AS usuario_nombre
FROM alertas a JOIN lecturas l ON a.lectura_id = l.lectura_id
JOIN medidores m ON l.medidor_id = m.medidor_id AND m.user_id = 200
LEFT JOIN usuarios u ON m.user_id = u.user_id
WHERE a.resuelta = false
