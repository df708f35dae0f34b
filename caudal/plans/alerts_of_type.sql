-- The 100 newest consumo_alto alerts with value, serial and owner name.
WITH top AS (
    SELECT *, row_number() OVER (ORDER BY fecha DESC, alerta_id DESC) AS rn
    FROM alertas WHERE tipo = 'consumo_alto'
)
SELECT t.rn, t.alerta_id, t.lectura_id, t.tipo, t.mensaje, t.resuelta, t.fecha, l.valor AS lectura_valor,
       m.serial AS medidor_serial, u.nombre AS usuario_nombre
FROM top t LEFT JOIN lecturas l ON t.lectura_id = l.lectura_id
LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
LEFT JOIN usuarios u ON m.user_id = u.user_id
WHERE t.rn <= 100
