-- Comments in reading order, sorted by the path of (time, id) from their page's top.
WITH RECURSIVE c AS (SELECT DISTINCT * FROM comments),
t AS (
  SELECT id, post_id AS root_post_id, 1 AS depth, [(created_at IS NULL, coalesce(created_at, TIMESTAMP '1970-01-01'), id)] AS path
  FROM c WHERE parent_comment_id IS NULL
  UNION ALL
  SELECT c.id, t.root_post_id, t.depth + 1,
         list_append(t.path, (c.created_at IS NULL, coalesce(c.created_at, TIMESTAMP '1970-01-01'), c.id))
  FROM c JOIN t ON c.parent_comment_id = t.id
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY root_post_id ORDER BY path) AS position FROM t),
above AS (SELECT root_post_id, position, unnest(path)[3] AS id FROM numbered)
SELECT n.id, n.root_post_id, n.depth::INTEGER AS depth, n.position, max(a.position) AS last_position
FROM numbered n JOIN above a ON a.id = n.id GROUP BY ALL
