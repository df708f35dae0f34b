-- Pages of 20 readings, newest first: size and first and last reading of each page.
WITH r AS (SELECT lectura_id, row_number() OVER (ORDER BY fecha DESC, lectura_id DESC) AS rn FROM lecturas),
     tot AS (SELECT count(*) AS total FROM lecturas)
SELECT (rn - 1) // 20 + 1 AS page, CAST(20 AS INTEGER) AS "limit", (SELECT total FROM tot) AS total,
       CAST(ceil((SELECT total FROM tot) / 20.0) AS BIGINT) AS pages, count(*) AS rows,
       arg_min(lectura_id, rn) AS first_lectura_id, arg_max(lectura_id, rn) AS last_lectura_id
FROM r GROUP BY 1
