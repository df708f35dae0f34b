-- Readings of known meters above 1000, with the value printed without trailing zeros.
SELECT lectura_id, 'consumo_alto' AS tipo,
       'Consumo anormalmente alto: ' ||
       regexp_replace(regexp_replace(CAST(valor AS VARCHAR), '0+$', ''), '\.$', '') AS mensaje
FROM lecturas
WHERE medidor_id IN (SELECT medidor_id FROM medidores) AND valor > 1000
