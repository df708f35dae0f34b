-- Totals and per-type counts of the 2024 alert report; a null resuelta is pending.
WITH a AS (
    SELECT tipo, coalesce(resuelta, false) AS r FROM alertas
    WHERE fecha BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
), t AS (
    SELECT tipo, count(*) AS total, count(*) FILTER (WHERE r) AS resueltas, count(*) FILTER (WHERE NOT r) AS pendientes
    FROM a GROUP BY tipo
)
SELECT CAST(coalesce(sum(total), 0) AS BIGINT) AS total_alertas,
       CAST(coalesce(sum(resueltas), 0) AS BIGINT) AS total_resueltas,
       CAST(coalesce(sum(pendientes), 0) AS BIGINT) AS total_pendientes,
       coalesce(map_from_entries(list({'k': tipo, 'v': {'total': total, 'resueltas': resueltas,
                                                         'pendientes': pendientes}})), MAP {}) AS estadisticas,
       DATE '2024-01-01' AS periodo_inicio, DATE '2024-12-31' AS periodo_fin
FROM t
