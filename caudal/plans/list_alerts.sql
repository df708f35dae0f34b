-- Admin listing of consumo_alto alerts, newest first, 20 per page.
SELECT row_number() OVER w AS rn, (row_number() OVER w - 1) // 20 + 1 AS page,
       a.alerta_id, a.lectura_id, a.tipo, a.mensaje, a.resuelta, a.fecha, a.created_at,
       l.valor AS lectura_valor, m.serial AS medidor_serial, u.nombre AS usuario_nombre, m.user_id AS usuario_id
FROM alertas a LEFT JOIN lecturas l ON a.lectura_id = l.lectura_id
LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
LEFT JOIN usuarios u ON m.user_id = u.user_id
WHERE a.tipo = 'consumo_alto'
WINDOW w AS (ORDER BY a.fecha DESC, a.alerta_id DESC)
