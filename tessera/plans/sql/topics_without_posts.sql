SELECT id, name FROM topics t
WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.topic_id = t.id)
