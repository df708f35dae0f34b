-- Active owned meters numbered per owner by serial then id.
SELECT m.user_id, row_number() OVER (PARTITION BY m.user_id ORDER BY m.serial, m.medidor_id) AS rn,
       m.medidor_id, m.serial, m.ubicacion, u.nombre AS usuario_nombre
FROM medidores m LEFT JOIN usuarios u ON m.user_id = u.user_id
WHERE m.activo = true AND m.user_id IS NOT NULL
