-- Batch 1 (odd ids) migrated, then batch 2 (even ids) loaded against it: the rows batch 2 adds.
WITH bp1 AS (SELECT * FROM bad_posts WHERE id % 2 = 1),
bc1 AS (SELECT * FROM bad_comments WHERE id % 2 = 1),
tok1 AS (
  SELECT id AS post_id, trim(t, ' ') AS username, 1 AS value FROM (SELECT id, unnest(string_split(upvotes, ',')) AS t FROM bp1)
  UNION
  SELECT id, trim(t, ' '), -1 FROM (SELECT id, unnest(string_split(downvotes, ',')) AS t FROM bp1)
),
tri1 AS (SELECT DISTINCT post_id, username, value FROM tok1 WHERE username <> ''),
names1 AS (
  SELECT username FROM (SELECT username FROM bp1 UNION SELECT username FROM bc1 UNION SELECT username FROM tri1)
  WHERE NOT (username IS NULL OR trim(username, ' ') = '') AND length(username) <= 25
),
tnames1 AS (SELECT DISTINCT topic AS name FROM bp1 WHERE NOT (topic IS NULL OR trim(topic, ' ') = '') AND length(topic) <= 30),
resolved1 AS (
  SELECT post_id, username, min(value) AS value FROM tri1 GROUP BY post_id, username HAVING count(DISTINCT value) = 1
),
bp2 AS (SELECT * FROM bad_posts WHERE id % 2 = 0),
bc2 AS (SELECT * FROM bad_comments WHERE id % 2 = 0),
tok2 AS (
  SELECT id AS post_id, trim(t, ' ') AS username, 1 AS value FROM (SELECT id, unnest(string_split(upvotes, ',')) AS t FROM bp2)
  UNION
  SELECT id, trim(t, ' '), -1 FROM (SELECT id, unnest(string_split(downvotes, ',')) AS t FROM bp2)
),
tri2 AS (SELECT DISTINCT post_id, username, value FROM tok2 WHERE username <> ''),
names2 AS (
  SELECT username FROM (SELECT username FROM bp2 UNION SELECT username FROM bc2 UNION SELECT username FROM tri2)
  WHERE NOT (username IS NULL OR trim(username, ' ') = '') AND length(username) <= 25
),
tnames2 AS (SELECT DISTINCT topic AS name FROM bp2 WHERE NOT (topic IS NULL OR trim(topic, ' ') = '') AND length(topic) <= 30),
resolved2 AS (
  SELECT post_id, username, min(value) AS value FROM tri2 GROUP BY post_id, username HAVING count(DISTINCT value) = 1
),
users1 AS (SELECT row_number() OVER (ORDER BY username) AS id, username FROM names1),
topics1 AS (SELECT row_number() OVER (ORDER BY name) AS id, name FROM tnames1),
posts1 AS (
  SELECT p.id FROM bp1 p JOIN topics1 t ON t.name = p.topic JOIN users1 u ON u.username = p.username
),
comments1 AS (
  SELECT c.id FROM bc1 c JOIN users1 u ON u.username = c.username
  WHERE c.text_content IS NOT NULL AND c.post_id IN (SELECT id FROM posts1)
),
votes1 AS (
  SELECT row_number() OVER (ORDER BY r.post_id, u.id) AS id, r.post_id, u.id AS user_id
  FROM resolved1 r JOIN users1 u ON u.username = r.username WHERE r.post_id IN (SELECT id FROM posts1)
),
new_users AS (
  SELECT (SELECT coalesce(max(id), 0) FROM users1) + row_number() OVER (ORDER BY username) AS id, username
  FROM names2 WHERE username NOT IN (SELECT username FROM users1)
),
new_topics AS (
  SELECT (SELECT coalesce(max(id), 0) FROM topics1) + row_number() OVER (ORDER BY name) AS id, name
  FROM tnames2 WHERE name NOT IN (SELECT name FROM topics1)
),
all_users AS (SELECT id, username FROM users1 UNION ALL SELECT id, username FROM new_users),
all_topics AS (SELECT id, name FROM topics1 UNION ALL SELECT id, name FROM new_topics),
new_posts AS (
  SELECT p.id FROM bp2 p JOIN all_topics t ON t.name = p.topic JOIN all_users u ON u.username = p.username
  WHERE p.id NOT IN (SELECT id FROM posts1)
),
all_posts AS (SELECT id FROM posts1 UNION ALL SELECT id FROM new_posts),
new_comments AS (
  SELECT c.id FROM bc2 c JOIN all_users u ON u.username = c.username
  WHERE c.text_content IS NOT NULL AND c.post_id IN (SELECT id FROM all_posts) AND c.id NOT IN (SELECT id FROM comments1)
),
fresh_votes AS (
  SELECT r.post_id, u.id AS user_id FROM resolved2 r JOIN all_users u ON u.username = r.username
  WHERE r.post_id IN (SELECT id FROM all_posts)
    AND NOT EXISTS (SELECT 1 FROM votes1 v WHERE v.post_id = r.post_id AND v.user_id = u.id)
),
new_votes AS (
  SELECT (SELECT coalesce(max(id), 0) FROM votes1) + row_number() OVER (ORDER BY post_id, user_id) AS id FROM fresh_votes
)
SELECT 'users' AS table_name, id, username AS name FROM new_users
UNION ALL SELECT 'topics', id, name FROM new_topics
UNION ALL SELECT 'posts', id, NULL FROM new_posts
UNION ALL SELECT 'comments', id, NULL FROM new_comments
UNION ALL SELECT 'votes', id, NULL FROM new_votes
