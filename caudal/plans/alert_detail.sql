-- Alert lookups from resolve requests, with access decisions.
WITH a AS (
    SELECT a.alerta_id, a.tipo, a.mensaje, a.resuelta, a.fecha, l.valor AS lectura_valor,
           l.fecha AS lectura_fecha, m.serial AS medidor_serial, m.ubicacion AS medidor_ubicacion,
           u.nombre AS usuario_nombre, u.email AS usuario_email, m.user_id AS owner_id
    FROM alertas a LEFT JOIN lecturas l ON a.lectura_id = l.lectura_id
    LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
    LEFT JOIN usuarios u ON m.user_id = u.user_id
), d AS (
    SELECT q.seq, q.alerta_id AS qid, a.*,
           CASE WHEN a.alerta_id IS NULL THEN 'not_found'
                WHEN q.submitter_role = 'admin' OR coalesce(a.owner_id = q.submitter_id, false) THEN 'ok'
                ELSE 'forbidden' END AS estado
    FROM alert_requests q LEFT JOIN a ON q.alerta_id = a.alerta_id
    WHERE q.accion = 'resolver'
)
SELECT seq, qid AS alerta_id, estado,
       CASE WHEN estado = 'ok' THEN tipo END AS tipo,
       CASE WHEN estado = 'ok' THEN mensaje END AS mensaje,
       CASE WHEN estado = 'ok' THEN resuelta END AS resuelta,
       CASE WHEN estado = 'ok' THEN fecha END AS fecha,
       CASE WHEN estado = 'ok' THEN lectura_valor END AS lectura_valor,
       CASE WHEN estado = 'ok' THEN lectura_fecha END AS lectura_fecha,
       CASE WHEN estado = 'ok' THEN medidor_serial END AS medidor_serial,
       CASE WHEN estado = 'ok' THEN medidor_ubicacion END AS medidor_ubicacion,
       CASE WHEN estado = 'ok' THEN usuario_nombre END AS usuario_nombre,
       CASE WHEN estado = 'ok' THEN usuario_email END AS usuario_email,
       CASE WHEN estado = 'ok' THEN owner_id END AS owner_id
FROM d
