-- User 100's report runs with the author's name, newest first.
SELECT row_number() OVER (ORDER BY r.fecha_generacion DESC, r.reporte_id DESC) AS rn,
       r.reporte_id, r.user_id, r.tipo_reporte, r.parametros, r.fecha_generacion, r.resumen, r.created_at,
       u.nombre AS usuario_nombre
FROM reportes r LEFT JOIN usuarios u ON r.user_id = u.user_id
WHERE r.user_id = 100
