-- Readings sharing meter, time and value with another reading, with the first copy's id and the copy count.
WITH g AS (
    SELECT medidor_id, fecha, valor, count(*) AS copias, min(lectura_id) AS primera_lectura_id
    FROM lecturas WHERE medidor_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
)
SELECT l.lectura_id, l.medidor_id, l.fecha, l.valor, g.primera_lectura_id, g.copias
FROM lecturas l JOIN g ON l.medidor_id = g.medidor_id AND l.fecha = g.fecha AND l.valor = g.valor
