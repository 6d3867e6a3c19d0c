SELECT id, name, description, created_by, created_at FROM topics
WHERE name = (SELECT name FROM topics WHERE id = 1)
