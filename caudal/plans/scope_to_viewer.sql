-- Readings reader 200 may see.
SELECT l.lectura_id, l.medidor_id FROM lecturas l
WHERE l.medidor_id IN (SELECT medidor_id FROM medidores WHERE user_id = 200)
