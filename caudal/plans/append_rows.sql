-- Alert creation requests with a reading and a type, inserted with new ids by seq at 2025-01-01 00:00.
SELECT seq, (SELECT max(alerta_id) FROM alertas) + row_number() OVER (ORDER BY seq) AS alerta_id,
       lectura_id, tipo, mensaje, false AS resuelta, TIMESTAMP '2025-01-01 00:00:00' AS fecha,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM alert_requests WHERE accion = 'crear' AND lectura_id IS NOT NULL AND tipo IS NOT NULL
