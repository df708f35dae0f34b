-- Admin listing of active users with the zone row nested, 10 per page.
SELECT row_number() OVER (ORDER BY u.user_id) AS rn, (row_number() OVER (ORDER BY u.user_id) - 1) // 10 + 1 AS page,
       u.user_id, u.nombre, u.email, u.telefono, u.rol, u.activo, u.ultimo_login, u.zona_id, u.created_at,
       u.updated_at,
       CASE WHEN z.zona_id IS NULL THEN NULL
            ELSE {'zona_id': z.zona_id, 'nombre_zona': z.nombre_zona, 'comuna': z.comuna, 'region': z.region}
       END AS zona
FROM usuarios u LEFT JOIN zonasrurales z ON u.zona_id = z.zona_id
WHERE u.activo = true
