-- Totals of the admin per-type alert counts since 2024-12-01 00:00.
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE resuelta = true) AS BIGINT) AS resueltas,
       CAST(count(*) FILTER (WHERE resuelta = false) AS BIGINT) AS pendientes,
       CAST(30 AS INTEGER) AS periodo_dias
FROM alertas WHERE fecha >= TIMESTAMP '2024-12-01 00:00:00'
