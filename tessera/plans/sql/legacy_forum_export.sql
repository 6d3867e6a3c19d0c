-- The live forum as flat legacy posts and comments, voters as lists of names.
WITH current AS (
  SELECT * FROM (SELECT DISTINCT * FROM votes WHERE user_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY user_id, post_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
),
voters AS (
  SELECT DISTINCT c.post_id, c.value, left(u.username, 50) AS name FROM current c JOIN users u ON u.id = c.user_id
),
listed AS (
  SELECT * FROM voters WHERE name <> '' AND NOT contains(name, ',') AND NOT starts_with(name, ' ') AND NOT ends_with(name, ' ')
),
lists AS (
  SELECT post_id, string_agg(name, ',' ORDER BY name) FILTER (value = 1) AS upvotes,
         string_agg(name, ',' ORDER BY name) FILTER (value = -1) AS downvotes
  FROM listed GROUP BY post_id
)
SELECT 'bad_posts' AS table_name, p.id, left(t.name, 50) AS topic, left(u.username, 50) AS username, left(p.title, 150) AS title,
       left(p.url, 4000) AS url, p.text_content, l.upvotes, l.downvotes, NULL::BIGINT AS post_id
FROM posts p LEFT JOIN topics t ON t.id = p.topic_id LEFT JOIN users u ON u.id = p.user_id LEFT JOIN lists l ON l.post_id = p.id
UNION ALL
SELECT 'bad_comments', c.id, NULL, left(u.username, 50), NULL, NULL, c.text_content, NULL, NULL, c.post_id
FROM (SELECT DISTINCT * FROM comments) c LEFT JOIN users u ON u.id = c.user_id
