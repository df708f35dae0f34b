-- Display labels of every alert.
SELECT a.alerta_id,
       CASE a.tipo WHEN 'consumo_alto' THEN 'Consumo Alto' WHEN 'variacion_brusca' THEN 'Variación Brusca'
                   WHEN 'consumo_cero' THEN 'Consumo Cero' ELSE a.tipo END AS tipo_label,
       CASE WHEN a.resuelta THEN 'Resuelta' ELSE 'Pendiente' END AS estado_label,
       CASE WHEN m.serial IS NULL OR m.serial = '' THEN 'N/A' ELSE m.serial END AS medidor_serial_label
FROM alertas a LEFT JOIN lecturas l ON a.lectura_id = l.lectura_id
LEFT JOIN medidores m ON l.medidor_id = m.medidor_id
