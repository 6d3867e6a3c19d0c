-- Legacy dump to normalised tables.
WITH tokens AS (
  SELECT id AS post_id, trim(t, ' ') AS username, 1 AS value FROM (SELECT id, unnest(string_split(upvotes, ',')) AS t FROM bad_posts)
  UNION
  SELECT id, trim(t, ' '), -1 FROM (SELECT id, unnest(string_split(downvotes, ',')) AS t FROM bad_posts)
),
triples AS (SELECT DISTINCT post_id, username, value FROM tokens WHERE username <> ''),
names AS (
  SELECT username FROM bad_posts UNION SELECT username FROM bad_comments UNION SELECT username FROM triples
),
users AS (
  SELECT row_number() OVER (ORDER BY username) AS id, username
  FROM names WHERE NOT (username IS NULL OR trim(username, ' ') = '') AND length(username) <= 25
),
topics AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT DISTINCT topic AS name FROM bad_posts) WHERE NOT (name IS NULL OR trim(name, ' ') = '') AND length(name) <= 30
),
posts AS (
  SELECT p.id, t.id AS topic_id, u.id AS user_id,
         left(coalesce(nullif(p.title, ''), '(untitled)'), 100) AS title,
         CASE WHEN NOT (p.url IS NULL OR trim(p.url, ' ') = '') THEN p.url END AS url,
         CASE WHEN NOT (p.url IS NULL OR trim(p.url, ' ') = '') THEN NULL ELSE coalesce(nullif(p.text_content, ''), 'No content provided') END AS text_content
  FROM bad_posts p JOIN topics t ON t.name = p.topic JOIN users u ON u.username = p.username
),
comments AS (
  SELECT c.id, c.post_id, u.id AS user_id, NULL::BIGINT AS parent_comment_id, c.text_content
  FROM bad_comments c JOIN users u ON u.username = c.username
  WHERE c.text_content IS NOT NULL AND c.post_id IN (SELECT id FROM posts)
),
resolved AS (
  SELECT post_id, username, min(value) AS value FROM triples GROUP BY post_id, username HAVING count(DISTINCT value) = 1
),
votes AS (
  SELECT row_number() OVER (ORDER BY r.post_id, u.id) AS id, r.post_id, u.id AS user_id, r.value::SMALLINT AS value
  FROM resolved r JOIN users u ON u.username = r.username WHERE r.post_id IN (SELECT id FROM posts)
)
SELECT 'users' AS table_name, count(*) AS rows FROM users
UNION ALL SELECT 'topics', count(*) FROM topics
UNION ALL SELECT 'posts', count(*) FROM posts
UNION ALL SELECT 'comments', count(*) FROM comments
UNION ALL SELECT 'votes', count(*) FROM votes
