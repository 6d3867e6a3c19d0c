WITH c AS (SELECT DISTINCT * FROM comments), v AS (SELECT DISTINCT * FROM votes),
gone AS (SELECT id FROM users WHERE last_login_at IS NULL)
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id, 'deleted' AS action FROM gone
  UNION ALL SELECT 'topics', id, 'owner_cleared' FROM topics WHERE created_by IN (SELECT id FROM gone)
  UNION ALL SELECT 'posts', id, 'owner_cleared' FROM posts WHERE user_id IN (SELECT id FROM gone)
  UNION ALL SELECT 'comments', id, 'owner_cleared' FROM c WHERE user_id IN (SELECT id FROM gone)
  UNION ALL SELECT 'votes', id, 'owner_cleared' FROM v WHERE user_id IN (SELECT id FROM gone)
)
