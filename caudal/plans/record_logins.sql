-- Users after stamping active users' latest login.
SELECT u.user_id,
       CASE WHEN u.activo = true THEN greatest(u.ultimo_login, g.m) ELSE u.ultimo_login END AS ultimo_login,
       u.updated_at
FROM usuarios u LEFT JOIN (SELECT user_id, max(login_at) AS m FROM login_events GROUP BY user_id) g
  ON u.user_id = g.user_id
