-- Meters after update requests without checks: per column, the latest request naming it wins.
WITH p AS (SELECT * FROM meter_requests WHERE accion = 'actualizar'),
     s AS (SELECT medidor_id, arg_max(serial, seq) AS v FROM p WHERE list_contains(set_fields, 'serial') GROUP BY 1),
     b AS (SELECT medidor_id, arg_max(ubicacion, seq) AS v FROM p WHERE list_contains(set_fields, 'ubicacion') GROUP BY 1),
     o AS (SELECT medidor_id, arg_max(user_id, seq) AS v FROM p WHERE list_contains(set_fields, 'user_id') GROUP BY 1),
     a AS (SELECT medidor_id, arg_max(activo, seq) AS v FROM p WHERE list_contains(set_fields, 'activo') GROUP BY 1),
     t AS (SELECT DISTINCT medidor_id FROM p)
SELECT m.medidor_id,
       CASE WHEN s.medidor_id IS NOT NULL THEN s.v ELSE m.serial END AS serial,
       CASE WHEN b.medidor_id IS NOT NULL THEN b.v ELSE m.ubicacion END AS ubicacion,
       CASE WHEN o.medidor_id IS NOT NULL THEN o.v ELSE m.user_id END AS user_id,
       CASE WHEN a.medidor_id IS NOT NULL THEN a.v ELSE m.activo END AS activo,
       CASE WHEN t.medidor_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE m.updated_at END AS updated_at
FROM medidores m LEFT JOIN s USING (medidor_id) LEFT JOIN b USING (medidor_id) LEFT JOIN o USING (medidor_id)
LEFT JOIN a USING (medidor_id) LEFT JOIN t USING (medidor_id)
