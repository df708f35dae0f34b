-- Per stored meter: readings, last reading, days without readings up to 2024-12-31, zeros, spikes, open alerts.
WITH r AS (
    SELECT medidor_id, count(*) AS n, max(fecha) AS last, count(*) FILTER (WHERE valor = 0) AS zeros,
           count(*) FILTER (WHERE valor > 1000) AS highs
    FROM lecturas WHERE medidor_id IS NOT NULL GROUP BY medidor_id
), a AS (
    SELECT l.medidor_id, count(*) AS pend FROM alertas al JOIN lecturas l ON al.lectura_id = l.lectura_id
    WHERE al.resuelta = false GROUP BY l.medidor_id
)
SELECT m.medidor_id, m.serial, m.activo, coalesce(r.n, 0) AS total_lecturas, r.last AS ultima_lectura,
       CAST(DATE '2024-12-31' - CAST(r.last AS DATE) AS INTEGER) AS dias_sin_lectura,
       coalesce(r.zeros, 0) AS lecturas_cero, coalesce(r.highs, 0) AS lecturas_altas,
       coalesce(a.pend, 0) AS alertas_pendientes
FROM medidores m LEFT JOIN r ON m.medidor_id = r.medidor_id LEFT JOIN a ON m.medidor_id = a.medidor_id
