-- Unscoped fleet counts and the latest reading time.
SELECT count(*) AS total_medidores,
       count(*) FILTER (WHERE activo = true) AS medidores_activos,
       count(*) FILTER (WHERE activo = false) AS medidores_inactivos,
       (SELECT max(fecha) FROM lecturas) AS ultima_lectura_fecha
FROM medidores
