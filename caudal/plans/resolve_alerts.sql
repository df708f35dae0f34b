-- Alerts after applying resolve requests by admins or the meter's owner.
WITH own AS (
    SELECT a.alerta_id, m.user_id AS owner_id FROM alertas a LEFT JOIN lecturas l ON a.lectura_id = l.lectura_id
    LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
), ok AS (
    SELECT DISTINCT q.alerta_id FROM alert_requests q JOIN own o ON q.alerta_id = o.alerta_id
    WHERE q.accion = 'resolver' AND (q.submitter_role = 'admin' OR coalesce(o.owner_id = q.submitter_id, false))
)
SELECT a.alerta_id, CASE WHEN ok.alerta_id IS NOT NULL THEN true ELSE a.resuelta END AS resuelta
FROM alertas a LEFT JOIN ok ON a.alerta_id = ok.alerta_id
