-- Meter lookups from update requests, with owner and the ten latest readings.
WITH lr AS (
    SELECT medidor_id,
           list({'lectura_id': lectura_id, 'fecha': fecha, 'valor': valor, 'observacion': observacion}
                ORDER BY fecha DESC, lectura_id DESC) AS a
    FROM (SELECT *, row_number() OVER (PARTITION BY medidor_id ORDER BY fecha DESC, lectura_id DESC) AS k
          FROM lecturas WHERE medidor_id IS NOT NULL) WHERE k <= 10
    GROUP BY medidor_id
), d AS (
    SELECT q.seq, q.medidor_id, m.serial, m.ubicacion, m.user_id, m.activo,
           CASE WHEN u.user_id IS NULL THEN NULL
                ELSE {'user_id': u.user_id, 'nombre': u.nombre, 'email': u.email} END AS usuario,
           lr.a,
           CASE WHEN m.medidor_id IS NULL THEN 'not_found'
                WHEN q.submitter_role = 'admin' OR coalesce(m.user_id = q.submitter_id, false) THEN 'ok'
                ELSE 'forbidden' END AS estado
    FROM meter_requests q LEFT JOIN medidores m ON q.medidor_id = m.medidor_id
    LEFT JOIN usuarios u ON m.user_id = u.user_id
    LEFT JOIN lr ON q.medidor_id = lr.medidor_id
    WHERE q.accion = 'actualizar'
)
SELECT seq, medidor_id, estado,
       CASE WHEN estado = 'ok' THEN serial END AS serial,
       CASE WHEN estado = 'ok' THEN ubicacion END AS ubicacion,
       CASE WHEN estado = 'ok' THEN user_id END AS user_id,
       CASE WHEN estado = 'ok' THEN activo END AS activo,
       CASE WHEN estado = 'ok' THEN usuario END AS usuario,
       CASE WHEN estado = 'ok' THEN coalesce(a, []) END AS ultimas_lecturas
FROM d
