-- Access decision of every change request for its submitter.
WITH m AS (SELECT medidor_id, user_id AS owner_id FROM medidores),
     r AS (SELECT l.lectura_id, m.owner_id FROM lecturas l LEFT JOIN m ON l.medidor_id = m.medidor_id),
     a AS (SELECT a.alerta_id, r.owner_id FROM alertas a LEFT JOIN r ON a.lectura_id = r.lectura_id)
SELECT 'medidor' AS entity, q.seq, q.medidor_id AS id,
       CASE WHEN m.medidor_id IS NULL THEN 'not_found'
            WHEN q.submitter_role = 'admin' OR coalesce(m.owner_id = q.submitter_id, false) THEN 'ok'
            ELSE 'forbidden' END AS decision
FROM meter_requests q LEFT JOIN m ON q.medidor_id = m.medidor_id WHERE q.medidor_id IS NOT NULL
UNION ALL
SELECT 'usuario', q.seq, q.user_id,
       CASE WHEN NOT (q.submitter_role = 'admin' OR q.user_id = q.submitter_id) THEN 'forbidden'
            WHEN u.user_id IS NULL THEN 'not_found' ELSE 'ok' END
FROM user_requests q LEFT JOIN usuarios u ON q.user_id = u.user_id WHERE q.user_id IS NOT NULL
UNION ALL
SELECT 'alerta', q.seq, q.alerta_id,
       CASE WHEN a.alerta_id IS NULL THEN 'not_found'
            WHEN q.submitter_role = 'admin' OR coalesce(a.owner_id = q.submitter_id, false) THEN 'ok'
            ELSE 'forbidden' END
FROM alert_requests q LEFT JOIN a ON q.alerta_id = a.alerta_id WHERE q.alerta_id IS NOT NULL
UNION ALL
SELECT 'lectura', q.seq, q.lectura_id,
       CASE WHEN r.lectura_id IS NULL THEN 'not_found'
            WHEN q.submitter_role = 'admin' OR coalesce(r.owner_id = q.submitter_id, false) THEN 'ok'
            ELSE 'forbidden' END
FROM alert_requests q LEFT JOIN r ON q.lectura_id = r.lectura_id
WHERE q.alerta_id IS NULL AND q.lectura_id IS NOT NULL
