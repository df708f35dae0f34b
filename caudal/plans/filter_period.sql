-- Each reading flagged by the March 2024 range, the 7 days before the 2024-12-31 clock, and that day.
SELECT lectura_id,
       fecha BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00' AS in_range,
       fecha >= TIMESTAMP '2024-12-24 00:00:00' AS in_days,
       fecha >= TIMESTAMP '2024-12-31 00:00:00' AS in_today
FROM lecturas
