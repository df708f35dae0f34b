-- All-time per-type alert counts (admin).
SELECT tipo, count(*) AS total, count(*) FILTER (WHERE resuelta = true) AS resueltas
FROM alertas GROUP BY tipo
