-- Stored alerts of the readings named by alert creation requests, numbered per reading newest first.
SELECT a.alerta_id, a.lectura_id,
       row_number() OVER (PARTITION BY a.lectura_id ORDER BY a.fecha DESC, a.alerta_id DESC) AS rn,
       a.tipo, a.mensaje, a.resuelta, a.fecha, l.valor AS lectura_valor, m.serial AS medidor_serial
FROM alertas a LEFT JOIN lecturas l ON a.lectura_id = l.lectura_id
LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
WHERE a.lectura_id IN (SELECT lectura_id FROM alert_requests WHERE accion = 'crear' AND lectura_id IS NOT NULL)
