-- Rows of the six stored tables breaking a declared rule.
SELECT DISTINCT * FROM (
    SELECT 'zonasrurales' AS table_name, zona_id AS row_key, 'pk_duplicate' AS rule FROM zonasrurales GROUP BY zona_id HAVING count(*) > 1
    UNION ALL SELECT 'usuarios', user_id, 'pk_duplicate' FROM usuarios GROUP BY user_id HAVING count(*) > 1
    UNION ALL SELECT 'medidores', medidor_id, 'pk_duplicate' FROM medidores GROUP BY medidor_id HAVING count(*) > 1
    UNION ALL SELECT 'lecturas', lectura_id, 'pk_duplicate' FROM lecturas GROUP BY lectura_id HAVING count(*) > 1
    UNION ALL SELECT 'alertas', alerta_id, 'pk_duplicate' FROM alertas GROUP BY alerta_id HAVING count(*) > 1
    UNION ALL SELECT 'reportes', reporte_id, 'pk_duplicate' FROM reportes GROUP BY reporte_id HAVING count(*) > 1
    UNION ALL SELECT 'zonasrurales', zona_id, 'not_null:nombre_zona' FROM zonasrurales WHERE nombre_zona IS NULL
    UNION ALL SELECT 'usuarios', user_id, 'not_null:nombre' FROM usuarios WHERE nombre IS NULL
    UNION ALL SELECT 'medidores', medidor_id, 'not_null:serial' FROM medidores WHERE serial IS NULL
    UNION ALL SELECT 'lecturas', lectura_id, 'not_null:fecha' FROM lecturas WHERE fecha IS NULL
    UNION ALL SELECT 'alertas', alerta_id, 'not_null:fecha' FROM alertas WHERE fecha IS NULL
    UNION ALL SELECT 'lecturas', lectura_id, 'not_null:valor' FROM lecturas WHERE valor IS NULL
    UNION ALL SELECT 'alertas', alerta_id, 'not_null:tipo' FROM alertas WHERE tipo IS NULL
    UNION ALL SELECT 'reportes', reporte_id, 'not_null:tipo_reporte' FROM reportes WHERE tipo_reporte IS NULL
    UNION ALL SELECT 'reportes', reporte_id, 'not_null:fecha_generacion' FROM reportes WHERE fecha_generacion IS NULL
    UNION ALL SELECT 'usuarios', user_id, 'unique:email' FROM usuarios
      WHERE email IN (SELECT email FROM usuarios WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
    UNION ALL SELECT 'medidores', medidor_id, 'unique:serial' FROM medidores
      WHERE serial IN (SELECT serial FROM medidores WHERE serial IS NOT NULL GROUP BY serial HAVING count(*) > 1)
    UNION ALL SELECT 'medidores', medidor_id, 'fk:user_id' FROM medidores
      WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM usuarios)
    UNION ALL SELECT 'usuarios', user_id, 'fk:zona_id' FROM usuarios
      WHERE zona_id IS NOT NULL AND zona_id NOT IN (SELECT zona_id FROM zonasrurales)
    UNION ALL SELECT 'lecturas', lectura_id, 'fk:medidor_id' FROM lecturas
      WHERE medidor_id IS NOT NULL AND medidor_id NOT IN (SELECT medidor_id FROM medidores)
    UNION ALL SELECT 'alertas', alerta_id, 'fk:lectura_id' FROM alertas
      WHERE lectura_id IS NOT NULL AND lectura_id NOT IN (SELECT lectura_id FROM lecturas)
    UNION ALL SELECT 'reportes', reporte_id, 'fk:user_id' FROM reportes
      WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM usuarios)
    UNION ALL SELECT 'zonasrurales', zona_id, 'length:nombre_zona' FROM zonasrurales WHERE length(nombre_zona) > 100
    UNION ALL SELECT 'zonasrurales', zona_id, 'length:comuna' FROM zonasrurales WHERE length(comuna) > 100
    UNION ALL SELECT 'zonasrurales', zona_id, 'length:region' FROM zonasrurales WHERE length(region) > 100
    UNION ALL SELECT 'usuarios', user_id, 'length:nombre' FROM usuarios WHERE length(nombre) > 100
    UNION ALL SELECT 'usuarios', user_id, 'length:email' FROM usuarios WHERE length(email) > 100
    UNION ALL SELECT 'usuarios', user_id, 'length:telefono' FROM usuarios WHERE length(telefono) > 20
    UNION ALL SELECT 'usuarios', user_id, 'length:rol' FROM usuarios WHERE length(rol) > 20
    UNION ALL SELECT 'medidores', medidor_id, 'length:serial' FROM medidores WHERE length(serial) > 50
    UNION ALL SELECT 'alertas', alerta_id, 'length:tipo' FROM alertas WHERE length(tipo) > 50
    UNION ALL SELECT 'reportes', reporte_id, 'length:tipo_reporte' FROM reportes WHERE length(tipo_reporte) > 50
    UNION ALL SELECT 'lecturas', lectura_id, 'check:valor' FROM lecturas WHERE valor < 0
)
