-- Reader 200's figures since 2024-12-31 00:00.
WITH own AS (SELECT medidor_id FROM medidores WHERE user_id = 200),
     today AS (SELECT * FROM lecturas WHERE fecha >= TIMESTAMP '2024-12-31 00:00:00'
               AND medidor_id IN (SELECT medidor_id FROM own))
SELECT (SELECT count(*) FROM own) AS total_medidores,
       (SELECT count(*) FROM today) AS lecturas_hoy,
       (SELECT CAST(coalesce(sum(valor), 0) AS DECIMAL(20,2)) FROM today) AS consumo_hoy,
       (SELECT count(*) FROM alertas WHERE fecha >= TIMESTAMP '2024-12-31 00:00:00' AND resuelta = false
          AND lectura_id IN (SELECT lectura_id FROM lecturas WHERE medidor_id IN (SELECT medidor_id FROM own)))
         AS alertas_hoy,
       TIMESTAMP '2024-12-31 12:00:00' AS ultima_actualizacion
