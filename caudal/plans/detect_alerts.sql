-- All three rules over the event-time baseline; fecha is the reading's time.
WITH w AS (
    SELECT lectura_id, fecha, valor, CAST(valor * 100 AS HUGEINT) AS v,
           count(*) OVER win AS n, CAST(sum(valor) OVER win * 100 AS HUGEINT) AS s
    FROM lecturas WHERE medidor_id IN (SELECT medidor_id FROM medidores)
    WINDOW win AS (PARTITION BY medidor_id ORDER BY fecha, lectura_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT lectura_id, 'consumo_alto' AS tipo,
       'Consumo anormalmente alto: ' ||
       regexp_replace(regexp_replace(CAST(valor AS VARCHAR), '0+$', ''), '\.$', '') AS mensaje,
       fecha, false AS resuelta
FROM w WHERE v > 100000
UNION ALL
SELECT lectura_id, 'consumo_cero', 'Consumo cero detectado - posible falla en el medidor', fecha, false
FROM w WHERE v = 0 AND s > 1000 * n
UNION ALL
SELECT lectura_id, 'variacion_brusca',
       'Variación del ' || CAST((200 * abs(n * v - s) + s) // (2 * s) AS VARCHAR) || '% detectada', fecha, false
FROM w WHERE n >= 3 AND s > 0 AND 2 * abs(n * v - s) > s
