-- Statement of every owner and month with readings, with the zone's median and the month before.
WITH r AS (
    SELECT l.lectura_id, l.valor, m.medidor_id, m.serial, u.user_id, u.nombre, u.zona_id,
           CAST(date_trunc('month', l.fecha) AS DATE) AS mes,
           (SELECT count(*) FROM alertas a WHERE a.lectura_id = l.lectura_id AND a.resuelta = false) AS pendientes
    FROM lecturas l JOIN medidores m ON l.medidor_id = m.medidor_id JOIN usuarios u ON m.user_id = u.user_id),
meters AS (
    SELECT user_id, mes, medidor_id, serial, count(*) AS total_lecturas, CAST(sum(valor) AS DECIMAL(20, 2)) AS consumo_total
    FROM r GROUP BY ALL),
lists AS (
    SELECT user_id, mes, list({'medidor_id': medidor_id, 'serial': serial, 'total_lecturas': total_lecturas,
                               'consumo_total': consumo_total} ORDER BY medidor_id) AS medidores
    FROM meters GROUP BY user_id, mes),
s AS (
    SELECT user_id, nombre, zona_id, mes, count(*) AS total_lecturas, CAST(sum(valor) AS DECIMAL(20, 2)) AS consumo_total,
           CAST(sum(pendientes) AS BIGINT) AS alertas_pendientes
    FROM r GROUP BY user_id, nombre, zona_id, mes),
z AS (
    SELECT zona_id, mes, list(consumo_total ORDER BY consumo_total) AS v, count(*) AS n FROM s WHERE zona_id IS NOT NULL GROUP BY ALL)
SELECT s.user_id, s.nombre, s.zona_id, s.mes, s.total_lecturas, s.consumo_total, lists.medidores, p.consumo_total AS consumo_anterior,
       CAST((CAST(z.v[(n + 1) // 2] AS DECIMAL(21, 3)) + z.v[n // 2 + 1]) * 0.5 AS DECIMAL(21, 3)) AS mediana_zona, s.alertas_pendientes
FROM s JOIN lists ON lists.user_id = s.user_id AND lists.mes = s.mes
LEFT JOIN s p ON p.user_id = s.user_id AND p.mes = s.mes - INTERVAL 1 MONTH
LEFT JOIN z ON z.zona_id = s.zona_id AND z.mes = s.mes
