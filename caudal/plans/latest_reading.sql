-- The newest reading (greatest fecha, then lectura_id) of each meter id.
SELECT medidor_id, lectura_id, fecha, valor, observacion
FROM (
    SELECT *, row_number() OVER (PARTITION BY medidor_id ORDER BY fecha DESC, lectura_id DESC) AS k
    FROM lecturas WHERE medidor_id IS NOT NULL
) WHERE k = 1
