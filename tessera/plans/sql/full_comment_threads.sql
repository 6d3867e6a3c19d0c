WITH RECURSIVE c AS (SELECT DISTINCT * FROM comments),
t AS (
  SELECT id, id AS root_comment_id, post_id AS root_post_id, 1 AS depth FROM c WHERE parent_comment_id IS NULL
  UNION ALL
  SELECT c.id, t.root_comment_id, t.root_post_id, t.depth + 1 FROM c JOIN t ON c.parent_comment_id = t.id
)
SELECT id, root_comment_id, root_post_id, depth::INTEGER AS depth FROM t
