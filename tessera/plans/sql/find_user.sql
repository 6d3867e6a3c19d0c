SELECT id, username, last_login_at, created_at FROM users WHERE username = 'amber_owl0'
