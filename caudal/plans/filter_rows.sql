-- Active meters whose serial contains MED- (case-sensitive).
SELECT medidor_id, serial, ubicacion, user_id, activo, created_at, updated_at
FROM medidores WHERE activo = true AND serial LIKE '%MED-%'
