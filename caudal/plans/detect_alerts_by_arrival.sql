-- Rules on arrival: the baseline of reading r is the five greatest (fecha, lectura_id) among its
-- meter's readings with lectura_id <= r's (brute force); fecha is the reading's created_at.
WITH r AS (
    SELECT lectura_id, medidor_id, fecha, valor, created_at
    FROM lecturas WHERE medidor_id IN (SELECT medidor_id FROM medidores)
), pairs AS (
    SELECT a.lectura_id, b.valor AS bv,
           row_number() OVER (PARTITION BY a.lectura_id ORDER BY b.fecha DESC, b.lectura_id DESC) AS k
    FROM r a JOIN r b ON a.medidor_id = b.medidor_id AND b.lectura_id <= a.lectura_id
), base AS (
    SELECT lectura_id, count(*) AS n, CAST(sum(bv) * 100 AS HUGEINT) AS s FROM pairs WHERE k <= 5 GROUP BY lectura_id
), w AS (
    SELECT r.lectura_id, r.valor, CAST(r.valor * 100 AS HUGEINT) AS v, r.created_at, base.n, base.s
    FROM r JOIN base USING (lectura_id)
)
SELECT lectura_id, 'consumo_alto' AS tipo,
       'Consumo anormalmente alto: ' ||
       regexp_replace(regexp_replace(CAST(valor AS VARCHAR), '0+$', ''), '\.$', '') AS mensaje,
       created_at AS fecha, false AS resuelta
FROM w WHERE v > 100000
UNION ALL
SELECT lectura_id, 'consumo_cero', 'Consumo cero detectado - posible falla en el medidor', created_at, false
FROM w WHERE v = 0 AND s > 1000 * n
UNION ALL
SELECT lectura_id, 'variacion_brusca',
       'Variación del ' || CAST((200 * abs(n * v - s) + s) // (2 * s) AS VARCHAR) || '% detectada', created_at, false
FROM w WHERE n >= 3 AND s > 0 AND 2 * abs(n * v - s) > s
