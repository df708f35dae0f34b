-- User lookups from update requests; permission is tested before existence.
WITH d AS (
    SELECT q.seq, q.user_id, u.nombre, u.email, u.telefono, u.rol, u.activo, u.ultimo_login, u.zona_id,
           CASE WHEN z.zona_id IS NULL THEN NULL
                ELSE {'zona_id': z.zona_id, 'nombre_zona': z.nombre_zona, 'comuna': z.comuna, 'region': z.region}
           END AS zona,
           CASE WHEN NOT (q.submitter_role = 'admin' OR q.user_id = q.submitter_id) THEN 'forbidden'
                WHEN u.user_id IS NULL THEN 'not_found' ELSE 'ok' END AS estado
    FROM user_requests q LEFT JOIN usuarios u ON q.user_id = u.user_id
    LEFT JOIN zonasrurales z ON u.zona_id = z.zona_id
    WHERE q.accion = 'actualizar' AND q.user_id IS NOT NULL
)
SELECT seq, user_id, estado,
       CASE WHEN estado = 'ok' THEN nombre END AS nombre, CASE WHEN estado = 'ok' THEN email END AS email,
       CASE WHEN estado = 'ok' THEN telefono END AS telefono, CASE WHEN estado = 'ok' THEN rol END AS rol,
       CASE WHEN estado = 'ok' THEN activo END AS activo,
       CASE WHEN estado = 'ok' THEN ultimo_login END AS ultimo_login,
       CASE WHEN estado = 'ok' THEN zona_id END AS zona_id, CASE WHEN estado = 'ok' THEN zona END AS zona
FROM d
