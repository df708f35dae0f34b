-- Readings more than 50% away from their trailing five-reading mean, computed in hundredths.
WITH w AS (
    SELECT lectura_id, CAST(valor * 100 AS HUGEINT) AS v,
           count(*) OVER win AS n, CAST(sum(valor) OVER win * 100 AS HUGEINT) AS s
    FROM lecturas WHERE medidor_id IN (SELECT medidor_id FROM medidores)
    WINDOW win AS (PARTITION BY medidor_id ORDER BY fecha, lectura_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), hit AS (
    SELECT lectura_id, CAST((200 * abs(n * v - s) + s) // (2 * s) AS BIGINT) AS percent
    FROM w WHERE n >= 3 AND s > 0 AND 2 * abs(n * v - s) > s
)
SELECT lectura_id, percent, 'variacion_brusca' AS tipo,
       'Variación del ' || CAST(percent AS VARCHAR) || '% detectada' AS mensaje
FROM hit
