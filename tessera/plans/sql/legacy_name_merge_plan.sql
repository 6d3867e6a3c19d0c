WITH held AS (
  SELECT 'post' AS source, id, username AS name FROM bad_posts
  UNION SELECT 'post', id, trim(unnest(string_split(upvotes, ',')), ' ') FROM bad_posts
  UNION SELECT 'post', id, trim(unnest(string_split(downvotes, ',')), ' ') FROM bad_posts
  UNION SELECT 'comment', id, username FROM bad_comments
),
uses AS (
  SELECT 'username' AS kind, name, count(*) AS uses FROM held WHERE trim(name, ' ') <> '' GROUP BY name
  UNION ALL
  SELECT 'topic', topic, count(*) FROM bad_posts WHERE trim(topic, ' ') <> '' GROUP BY topic
)
SELECT kind, name, uses,
       first_value(name) OVER (PARTITION BY kind, lower(trim(name, ' ')) ORDER BY uses DESC, name) AS merged_name
FROM uses
QUALIFY count(*) OVER (PARTITION BY kind, lower(trim(name, ' '))) > 1
