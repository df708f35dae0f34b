-- Admin per-type alert counts since 2024-12-01 00:00.
SELECT tipo, count(*) AS total, count(*) FILTER (WHERE resuelta = true) AS resueltas,
       count(*) FILTER (WHERE resuelta = false) AS pendientes
FROM alertas WHERE fecha >= TIMESTAMP '2024-12-01 00:00:00' GROUP BY tipo
