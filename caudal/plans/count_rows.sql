-- How many active meters have a serial containing MED-.
SELECT count(*) AS n FROM medidores WHERE activo = true AND serial LIKE '%MED-%'
