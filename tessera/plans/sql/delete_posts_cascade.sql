WITH RECURSIVE c AS (SELECT DISTINCT * FROM comments), v AS (SELECT DISTINCT * FROM votes),
gone_posts AS (SELECT 1::BIGINT AS id),
sub AS (
  SELECT id FROM c WHERE post_id IN (SELECT id FROM gone_posts)
  UNION
  SELECT c.id FROM c JOIN sub ON c.parent_comment_id = sub.id
)
SELECT DISTINCT * FROM (
  SELECT 'posts' AS table_name, id, 'deleted' AS action FROM posts WHERE id IN (SELECT id FROM gone_posts)
  UNION ALL SELECT 'votes', id, 'deleted' FROM v WHERE post_id IN (SELECT id FROM gone_posts)
  UNION ALL SELECT 'comments', id, 'deleted' FROM sub
)
