-- Admin listing of consumo report runs, newest first, 10 per page.
SELECT row_number() OVER w AS rn, (row_number() OVER w - 1) // 10 + 1 AS page,
       reporte_id, user_id, tipo_reporte, parametros, fecha_generacion, resumen, created_at
FROM reportes WHERE tipo_reporte = 'consumo'
WINDOW w AS (ORDER BY fecha_generacion DESC, reporte_id DESC)
