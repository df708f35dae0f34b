-- Zero readings whose trailing five-reading mean (the reading included) exceeds 10.
WITH w AS (
    SELECT lectura_id, valor,
           count(*) OVER win AS n, CAST(sum(valor) OVER win * 100 AS HUGEINT) AS s
    FROM lecturas WHERE medidor_id IN (SELECT medidor_id FROM medidores)
    WINDOW win AS (PARTITION BY medidor_id ORDER BY fecha, lectura_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT lectura_id, 'consumo_cero' AS tipo, 'Consumo cero detectado - posible falla en el medidor' AS mensaje
FROM w WHERE valor = 0 AND s > 1000 * n
