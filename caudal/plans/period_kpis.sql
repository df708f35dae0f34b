-- Admin headline figures since 2024-12-01 00:00 (30 days before the 2024-12-31 clock).
SELECT (SELECT count(*) FROM medidores) AS total_medidores,
       (SELECT count(*) FROM lecturas WHERE fecha >= TIMESTAMP '2024-12-01 00:00:00') AS total_lecturas,
       (SELECT CAST(coalesce(sum(valor), 0) AS DECIMAL(20,2)) FROM lecturas
         WHERE fecha >= TIMESTAMP '2024-12-01 00:00:00') AS consumo_total,
       (SELECT count(*) FROM alertas WHERE resuelta = false) AS alertas_pendientes,
       (SELECT count(*) FROM usuarios) AS total_usuarios,
       CAST(30 AS INTEGER) AS periodo_dias
