-- Readings named by device acknowledgements.
SELECT * FROM lecturas WHERE lectura_id IN (SELECT lectura_id FROM sync_acks)
