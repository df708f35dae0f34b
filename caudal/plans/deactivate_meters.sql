-- Meters after allowed deactivation requests at 2025-01-01 00:00.
WITH ok AS (
    SELECT DISTINCT q.medidor_id FROM meter_requests q JOIN medidores m ON q.medidor_id = m.medidor_id
    WHERE q.accion = 'desactivar' AND (q.submitter_role = 'admin' OR coalesce(m.user_id = q.submitter_id, false))
)
SELECT m.medidor_id, CASE WHEN ok.medidor_id IS NOT NULL THEN false ELSE m.activo END AS activo,
       CASE WHEN ok.medidor_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE m.updated_at END AS updated_at
FROM medidores m LEFT JOIN ok ON m.medidor_id = ok.medidor_id
