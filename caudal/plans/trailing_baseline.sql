-- Per reading of a known meter: count and exact sum of it and up to four readings before it
-- (by fecha, then lectura_id), and their mean as a double.
WITH r AS (
    SELECT l.lectura_id, l.medidor_id, l.fecha, l.valor
    FROM lecturas l WHERE l.medidor_id IN (SELECT medidor_id FROM medidores)
), w AS (
    SELECT lectura_id, medidor_id,
           count(*) OVER win AS n, sum(valor) OVER win AS s
    FROM r
    WINDOW win AS (PARTITION BY medidor_id ORDER BY fecha, lectura_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT lectura_id, medidor_id, CAST(n AS INTEGER) AS baseline_count, CAST(s AS DECIMAL(14,2)) AS baseline_sum,
       CAST(s AS DOUBLE) / n AS baseline_mean
FROM w
