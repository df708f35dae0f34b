-- Alerts of each meter, divided where more than seven days lie between two of them.
WITH a AS (
    SELECT l.medidor_id, a.*, a.fecha - lag(a.fecha) OVER w > INTERVAL 168 HOUR AS apart
    FROM alertas a JOIN lecturas l ON a.lectura_id = l.lectura_id WHERE l.medidor_id IS NOT NULL
    WINDOW w AS (PARTITION BY l.medidor_id ORDER BY a.fecha, a.alerta_id)),
i AS (SELECT *, sum(CASE WHEN apart THEN 1 ELSE 0 END) OVER (PARTITION BY medidor_id ORDER BY fecha, alerta_id) AS incident FROM a)
SELECT medidor_id, arg_min(alerta_id, (fecha, alerta_id)) AS alerta_id, min(fecha) AS inicio, max(fecha) AS fin, count(*) AS total_alertas,
       count(*) FILTER (resuelta = false) AS alertas_pendientes, list_sort(list(DISTINCT tipo)) AS tipos
FROM i GROUP BY medidor_id, incident
