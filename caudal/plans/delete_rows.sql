-- Hard-delete decision per meter id named by deactivation requests.
SELECT i.medidor_id,
       CASE WHEN i.medidor_id NOT IN (SELECT medidor_id FROM medidores) THEN 'not_found'
            WHEN i.medidor_id IN (SELECT medidor_id FROM lecturas WHERE medidor_id IS NOT NULL) THEN 'has_children'
            ELSE 'deleted' END AS estado
FROM (SELECT DISTINCT medidor_id FROM meter_requests WHERE accion = 'desactivar' AND medidor_id IS NOT NULL) i
