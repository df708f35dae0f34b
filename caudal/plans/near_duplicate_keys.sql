-- Rows whose serial or email equals another row's after trimming and lower-casing, and zones loaded twice,
-- each mapped to the smallest key of its group.
WITH s AS (
    SELECT medidor_id AS row_key, lower(trim(serial)) AS k FROM medidores WHERE serial IS NOT NULL
), e AS (
    SELECT user_id AS row_key, lower(trim(email)) AS k FROM usuarios WHERE email IS NOT NULL
), z AS (
    SELECT zona_id AS row_key, nombre_zona, comuna, region FROM zonasrurales
)
SELECT 'medidores' AS table_name, row_key, min(row_key) OVER (PARTITION BY k) AS canonical_key, 'serial_folded' AS rule
FROM s QUALIFY count(*) OVER (PARTITION BY k) > 1 AND row_key <> min(row_key) OVER (PARTITION BY k)
UNION ALL
SELECT 'usuarios', row_key, min(row_key) OVER (PARTITION BY k), 'email_folded'
FROM e QUALIFY count(*) OVER (PARTITION BY k) > 1 AND row_key <> min(row_key) OVER (PARTITION BY k)
UNION ALL
SELECT 'zonasrurales', row_key, min(row_key) OVER (PARTITION BY nombre_zona, comuna, region), 'zone_repeat'
FROM z QUALIFY count(*) OVER (PARTITION BY nombre_zona, comuna, region) > 1
          AND row_key <> min(row_key) OVER (PARTITION BY nombre_zona, comuna, region)
