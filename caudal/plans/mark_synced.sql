-- Readings after applying device acknowledgements at 2025-01-01 00:00.
SELECT l.lectura_id,
       CASE WHEN a.lectura_id IS NOT NULL THEN true ELSE l.sincronizado END AS sincronizado,
       CASE WHEN a.lectura_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE l.updated_at END AS updated_at
FROM lecturas l LEFT JOIN (SELECT DISTINCT lectura_id FROM sync_acks) a ON l.lectura_id = a.lectura_id
