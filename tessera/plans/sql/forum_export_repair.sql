WITH RECURSIVE u AS (
  SELECT id, min(id) OVER (PARTITION BY username) AS kept, username, created_at FROM users WHERE trim(username, ' ') <> '' AND length(username) <= 25
),
t AS (
  SELECT id, min(id) OVER (PARTITION BY name) AS kept, name, created_by, created_at FROM topics WHERE trim(name, ' ') <> '' AND length(name) <= 30
),
p AS (
  SELECT p.id, u.kept AS owner_id, CASE WHEN trim(coalesce(left(title, 100), ''), ' ') = '' THEN '(untitled)' ELSE left(title, 100) END AS name, p.created_at
  FROM posts p JOIN t ON t.id = p.topic_id LEFT JOIN u ON u.id = p.user_id
),
usable AS (SELECT DISTINCT * FROM comments WHERE trim(text_content, ' ') <> '' AND post_id IN (SELECT id FROM p)),
c AS (
  SELECT id, user_id, created_at FROM usable WHERE parent_comment_id IS NULL
  UNION ALL
  SELECT r.id, r.user_id, r.created_at FROM usable r JOIN c ON c.id = r.parent_comment_id
),
v AS (
  SELECT v.id, v.post_id, u.kept AS owner_id, v.created_at
  FROM (SELECT DISTINCT * FROM votes) v LEFT JOIN u ON u.id = v.user_id WHERE v.value IN (1, -1) AND v.post_id IN (SELECT id FROM p)
  QUALIFY u.kept IS NULL OR row_number() OVER (PARTITION BY u.kept, v.post_id ORDER BY v.created_at DESC NULLS LAST, v.id DESC) = 1
),
kept AS (
  SELECT 'users' AS table_name, id, NULL::BIGINT AS owner_id, username AS name, created_at FROM u WHERE id = kept
  UNION ALL SELECT 'topics', t.id, u.kept, t.name, t.created_at FROM t LEFT JOIN u ON u.id = t.created_by WHERE t.id = t.kept
  UNION ALL SELECT 'posts', id, owner_id, name, created_at FROM p
  UNION ALL SELECT 'comments', c.id, u.kept, NULL, c.created_at FROM c LEFT JOIN u ON u.id = c.user_id
  UNION ALL SELECT 'votes', id, owner_id, NULL, created_at FROM v
)
SELECT table_name, id, owner_id, name, coalesce(created_at, TIMESTAMPTZ '2024-02-01 00:00:00+00') AS created_at FROM kept
