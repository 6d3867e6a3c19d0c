WITH RECURSIVE c AS (SELECT DISTINCT * FROM comments), v AS (SELECT DISTINCT * FROM votes),
gone_topics AS (SELECT id FROM (VALUES (1::BIGINT), (2::BIGINT)) AS x(id)),
gone_posts AS (SELECT id FROM posts WHERE topic_id IN (SELECT id FROM gone_topics)),
sub AS (
  SELECT id FROM c WHERE post_id IN (SELECT id FROM gone_posts)
  UNION
  SELECT c.id FROM c JOIN sub ON c.parent_comment_id = sub.id
)
SELECT DISTINCT * FROM (
  SELECT 'topics' AS table_name, id, 'deleted' AS action FROM topics WHERE id IN (SELECT id FROM gone_topics)
  UNION ALL SELECT 'posts', id, 'deleted' FROM gone_posts
  UNION ALL SELECT 'votes', id, 'deleted' FROM v WHERE post_id IN (SELECT id FROM gone_posts)
  UNION ALL SELECT 'comments', id, 'deleted' FROM sub
)
