-- Users after allowed deactivation requests (admins, never oneself) at 2025-01-01 00:00.
WITH ok AS (
    SELECT DISTINCT q.user_id FROM user_requests q JOIN usuarios u ON q.user_id = u.user_id
    WHERE q.accion = 'desactivar' AND q.submitter_role = 'admin' AND q.user_id IS DISTINCT FROM q.submitter_id
)
SELECT u.user_id, CASE WHEN ok.user_id IS NOT NULL THEN false ELSE u.activo END AS activo,
       CASE WHEN ok.user_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE u.updated_at END AS updated_at
FROM usuarios u LEFT JOIN ok ON u.user_id = ok.user_id
