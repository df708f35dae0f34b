-- Users matching request emails after lower-casing both sides.
WITH p AS (SELECT DISTINCT email AS probe FROM user_requests WHERE email IS NOT NULL)
SELECT p.probe, u.user_id, u.email, u.nombre, u.activo
FROM p JOIN usuarios u ON lower(u.email) = lower(p.probe)
