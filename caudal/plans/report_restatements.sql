-- Logged consumption reports: readings known when each ran, and today.
WITH p AS (
    SELECT reporte_id, fecha_generacion, try_cast(parametros AS JSON) AS j FROM reportes
    WHERE tipo_reporte = 'consumo' AND json_valid(parametros)),
r AS (
    SELECT reporte_id, fecha_generacion, try_cast(j ->> 'start_date' AS TIMESTAMP) AS desde, try_cast(j ->> 'end_date' AS TIMESTAMP) AS hasta,
           nullif(j ->> 'user_id', '') AS usuario, nullif(j ->> 'zona_id', '') AS zona
    FROM p WHERE json_type(j) = 'OBJECT' AND regexp_full_match(j ->> 'start_date', '\d{4}-\d\d-\d\d')
      AND regexp_full_match(j ->> 'end_date', '\d{4}-\d\d-\d\d')),
l AS (
    SELECT l.fecha, l.valor, l.created_at, m.user_id, u.zona_id FROM lecturas l
    LEFT JOIN medidores m ON l.medidor_id = m.medidor_id LEFT JOIN usuarios u ON m.user_id = u.user_id)
SELECT r.reporte_id, r.fecha_generacion,
       count(l.valor) FILTER (l.created_at IS NULL OR l.created_at <= r.fecha_generacion) AS lecturas_entonces,
       count(l.valor) AS lecturas_actuales,
       CAST(coalesce(sum(l.valor) FILTER (l.created_at IS NULL OR l.created_at <= r.fecha_generacion), 0) AS DECIMAL(20,2)) AS consumo_entonces,
       CAST(coalesce(sum(l.valor), 0) AS DECIMAL(20,2)) AS consumo_actual
FROM r LEFT JOIN l ON l.fecha BETWEEN r.desde AND r.hasta
    AND (r.usuario IS NULL OR l.user_id = try_cast(r.usuario AS BIGINT)) AND (r.zona IS NULL OR l.zona_id = try_cast(r.zona AS BIGINT))
WHERE r.desde IS NOT NULL AND r.hasta IS NOT NULL
GROUP BY r.reporte_id, r.fecha_generacion
