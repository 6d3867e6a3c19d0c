SELECT id, username, last_login_at FROM users
WHERE last_login_at IS NULL OR last_login_at < TIMESTAMPTZ '2023-02-01 00:00:00+00'
