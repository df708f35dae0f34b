-- Active users with a zone id and the zone name.
SELECT u.user_id, u.nombre, u.email, u.telefono, u.rol, u.zona_id, z.nombre_zona
FROM usuarios u LEFT JOIN zonasrurales z ON u.zona_id = z.zona_id
WHERE u.activo = true AND u.zona_id IS NOT NULL
