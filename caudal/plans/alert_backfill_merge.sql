-- Backfilled alerts with no stored alert of the same reading and exact type, numbered above the
-- stored ids in (lectura_id, tipo) order.
WITH w AS (
    SELECT lectura_id, fecha, valor, CAST(valor * 100 AS HUGEINT) AS v,
           count(*) OVER win AS n, CAST(sum(valor) OVER win * 100 AS HUGEINT) AS s
    FROM lecturas WHERE medidor_id IN (SELECT medidor_id FROM medidores)
    WINDOW win AS (PARTITION BY medidor_id ORDER BY fecha, lectura_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), cand AS (
    SELECT lectura_id, 'consumo_alto' AS tipo,
           'Consumo anormalmente alto: ' ||
           regexp_replace(regexp_replace(CAST(valor AS VARCHAR), '0+$', ''), '\.$', '') AS mensaje, fecha
    FROM w WHERE v > 100000
    UNION ALL
    SELECT lectura_id, 'consumo_cero', 'Consumo cero detectado - posible falla en el medidor', fecha
    FROM w WHERE v = 0 AND s > 1000 * n
    UNION ALL
    SELECT lectura_id, 'variacion_brusca',
           'Variación del ' || CAST((200 * abs(n * v - s) + s) // (2 * s) AS VARCHAR) || '% detectada', fecha
    FROM w WHERE n >= 3 AND s > 0 AND 2 * abs(n * v - s) > s
), fresh AS (
    SELECT c.* FROM cand c
    WHERE NOT EXISTS (SELECT 1 FROM alertas a WHERE a.lectura_id = c.lectura_id AND a.tipo = c.tipo)
)
SELECT (SELECT coalesce(max(alerta_id), 0) FROM alertas) + row_number() OVER (ORDER BY lectura_id, tipo) AS alerta_id,
       lectura_id, tipo, mensaje, fecha, false AS resuelta
FROM fresh
