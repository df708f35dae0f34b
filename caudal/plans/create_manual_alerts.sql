-- Outcomes of alert creation requests at 2025-01-01 00:00, new ids above the stored ones by seq.
WITH d AS (
    SELECT q.seq, q.lectura_id, q.tipo, q.mensaje,
           CASE WHEN q.submitter_role IS DISTINCT FROM 'admin' THEN 'forbidden'
                WHEN q.lectura_id IS NULL OR q.tipo IS NULL OR q.tipo = '' OR q.mensaje IS NULL OR q.mensaje = ''
                  THEN 'missing_field'
                WHEN q.lectura_id NOT IN (SELECT lectura_id FROM lecturas) THEN 'reading_not_found'
                ELSE 'creada' END AS estado
    FROM alert_requests q WHERE q.accion = 'crear'
), n AS (
    SELECT seq, (SELECT max(alerta_id) FROM alertas) + row_number() OVER (ORDER BY seq) AS alerta_id
    FROM d WHERE estado = 'creada'
)
SELECT d.seq, d.estado, n.alerta_id, d.lectura_id, d.tipo, d.mensaje,
       CASE WHEN d.estado = 'creada' THEN false END AS resuelta,
       CASE WHEN d.estado = 'creada' THEN TIMESTAMP '2025-01-01 00:00:00' END AS fecha
FROM d LEFT JOIN n ON d.seq = n.seq
