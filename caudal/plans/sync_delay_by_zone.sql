-- Seconds from field to service per zone and month, with exact percentiles.
WITH d AS (
    SELECT u.zona_id, CAST(date_trunc('month', l.fecha) AS DATE) AS mes,
           CAST(floor((epoch_us(l.created_at) - epoch_us(l.fecha)) / 1000000.0) AS BIGINT) AS delay
    FROM lecturas l LEFT JOIN medidores m ON l.medidor_id = m.medidor_id LEFT JOIN usuarios u ON m.user_id = u.user_id
    WHERE l.created_at IS NOT NULL)
SELECT zona_id, mes, count(*) AS total_lecturas, quantile_disc(delay, 0.5) AS retraso_mediano,
       quantile_disc(delay, 0.95) AS retraso_p95, max(delay) AS retraso_maximo
FROM d GROUP BY zona_id, mes
