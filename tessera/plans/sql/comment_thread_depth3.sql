WITH RECURSIVE c AS (SELECT DISTINCT * FROM comments),
t AS (
  SELECT post_id AS root_post_id, id, parent_comment_id, 1 AS depth, text_content, created_at FROM c WHERE parent_comment_id IS NULL
  UNION ALL
  SELECT t.root_post_id, c.id, c.parent_comment_id, t.depth + 1, c.text_content, c.created_at
  FROM c JOIN t ON c.parent_comment_id = t.id WHERE t.depth < 3
)
SELECT root_post_id, id, parent_comment_id, depth::INTEGER AS depth, text_content, created_at FROM t
