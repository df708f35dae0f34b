-- Active meters numbered per owner's zone by serial then id.
SELECT u.zona_id, row_number() OVER (PARTITION BY u.zona_id ORDER BY m.serial, m.medidor_id) AS rn,
       m.medidor_id, m.serial, m.ubicacion, m.user_id, u.nombre AS usuario_nombre
FROM medidores m JOIN usuarios u ON m.user_id = u.user_id
WHERE m.activo = true AND u.zona_id IS NOT NULL
