-- The 50 newest alertas report runs with the author's name.
WITH top AS (
    SELECT *, row_number() OVER (ORDER BY fecha_generacion DESC, reporte_id DESC) AS rn
    FROM reportes WHERE tipo_reporte = 'alertas'
)
SELECT t.rn, t.reporte_id, t.user_id, t.tipo_reporte, t.parametros, t.fecha_generacion, t.resumen, t.created_at,
       u.nombre AS usuario_nombre
FROM top t LEFT JOIN usuarios u ON t.user_id = u.user_id WHERE t.rn <= 50
