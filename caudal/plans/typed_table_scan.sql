-- The stored readings, unchanged.
SELECT lectura_id, medidor_id, fecha, valor, observacion, latitud, longitud, sincronizado, created_at, updated_at
FROM lecturas
