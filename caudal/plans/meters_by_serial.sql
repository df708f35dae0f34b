-- Meters whose serial exactly equals a serial named in meter requests.
SELECT medidor_id, serial, ubicacion, user_id, activo FROM medidores
WHERE serial IN (SELECT serial FROM meter_requests WHERE serial IS NOT NULL)
