-- Admin listing of active meters whose serial contains 00, with owner, zone, latest reading and count.
WITH lr AS (
    SELECT *, row_number() OVER (PARTITION BY medidor_id ORDER BY fecha DESC, lectura_id DESC) AS k,
           count(*) OVER (PARTITION BY medidor_id) AS c
    FROM lecturas WHERE medidor_id IS NOT NULL
), latest AS (
    SELECT medidor_id, c,
           {'lectura_id': lectura_id, 'fecha': fecha, 'valor': valor, 'observacion': observacion,
            'latitud': latitud, 'longitud': longitud, 'sincronizado': sincronizado} AS ultima_lectura
    FROM lr WHERE k = 1
), owner AS (
    SELECT u.user_id,
           {'user_id': u.user_id, 'nombre': u.nombre, 'email': u.email,
            'zona': CASE WHEN z.zona_id IS NULL THEN NULL
                         ELSE {'zona_id': z.zona_id, 'nombre_zona': z.nombre_zona} END} AS usuario
    FROM usuarios u LEFT JOIN zonasrurales z ON u.zona_id = z.zona_id
)
SELECT row_number() OVER (ORDER BY m.medidor_id) AS rn, (row_number() OVER (ORDER BY m.medidor_id) - 1) // 10 + 1 AS page,
       m.medidor_id, m.serial, m.ubicacion, m.user_id, m.activo, o.usuario, latest.ultima_lectura,
       coalesce(latest.c, 0) AS total_lecturas_conteo
FROM medidores m LEFT JOIN owner o ON m.user_id = o.user_id
LEFT JOIN latest ON m.medidor_id = latest.medidor_id
WHERE m.activo = true AND m.serial LIKE '%00%'
