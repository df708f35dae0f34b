-- Reading lookups from alert creation requests, with access decisions.
WITH r AS (
    SELECT l.lectura_id, l.medidor_id, l.fecha, l.valor, l.observacion, m.serial AS medidor_serial,
           m.user_id AS owner_id, u.nombre AS usuario_nombre
    FROM lecturas l LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
    LEFT JOIN usuarios u ON m.user_id = u.user_id
), d AS (
    SELECT q.seq, q.lectura_id, r.*,
           CASE WHEN r.lectura_id IS NULL THEN 'not_found'
                WHEN q.submitter_role = 'admin' OR coalesce(r.owner_id = q.submitter_id, false) THEN 'ok'
                ELSE 'forbidden' END AS estado
    FROM alert_requests q LEFT JOIN r ON q.lectura_id = r.lectura_id
    WHERE q.accion = 'crear' AND q.lectura_id IS NOT NULL
)
SELECT seq, lectura_id, estado,
       CASE WHEN estado = 'ok' THEN medidor_id END AS medidor_id,
       CASE WHEN estado = 'ok' THEN fecha END AS fecha,
       CASE WHEN estado = 'ok' THEN valor END AS valor,
       CASE WHEN estado = 'ok' THEN observacion END AS observacion,
       CASE WHEN estado = 'ok' THEN medidor_serial END AS medidor_serial,
       CASE WHEN estado = 'ok' THEN usuario_nombre END AS usuario_nombre,
       CASE WHEN estado = 'ok' THEN owner_id END AS owner_id
FROM d
