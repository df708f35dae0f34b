-- Zones and readings stored twice, and the users and alerts that name the copies.
WITH z AS (SELECT zona_id, min(zona_id) OVER (PARTITION BY nombre_zona, comuna, region) AS kept_id FROM zonasrurales),
l AS (SELECT lectura_id, min(lectura_id) OVER (PARTITION BY medidor_id, fecha, valor) AS kept_id FROM lecturas WHERE medidor_id IS NOT NULL)
SELECT 'zonasrurales' AS table_name, zona_id AS row_key, kept_id FROM z WHERE zona_id <> kept_id
UNION ALL SELECT 'lecturas', lectura_id, kept_id FROM l WHERE lectura_id <> kept_id
UNION ALL SELECT 'usuarios', u.user_id, z.kept_id FROM usuarios u JOIN z ON u.zona_id = z.zona_id WHERE z.zona_id <> z.kept_id
UNION ALL SELECT 'alertas', a.alerta_id, l.kept_id FROM alertas a JOIN l ON a.lectura_id = l.lectura_id WHERE l.lectura_id <> l.kept_id
