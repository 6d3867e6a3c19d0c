-- Legacy rows that would break the normalised schema.
WITH tokens AS (
  SELECT id AS post_id, trim(t, ' ') AS username, 1 AS value FROM (SELECT id, unnest(string_split(upvotes, ',')) AS t FROM bad_posts)
  UNION
  SELECT id, trim(t, ' '), -1 FROM (SELECT id, unnest(string_split(downvotes, ',')) AS t FROM bad_posts)
),
triples AS (SELECT DISTINCT post_id, username, value FROM tokens WHERE username <> '')
SELECT DISTINCT * FROM (
  SELECT 'bad_posts' AS table_name, 'username_too_long' AS rule, id AS row_id, username AS value FROM bad_posts WHERE length(username) > 25 AND trim(username, ' ') <> ''
  UNION ALL SELECT 'bad_comments', 'username_too_long', id, username FROM bad_comments WHERE length(username) > 25 AND trim(username, ' ') <> ''
  UNION ALL SELECT 'bad_posts', 'username_too_long', post_id, username FROM triples WHERE length(username) > 25
  UNION ALL SELECT 'bad_posts', 'topic_too_long', id, topic FROM bad_posts WHERE length(topic) > 30 AND trim(topic, ' ') <> ''
  UNION ALL SELECT 'bad_posts', 'vote_conflict', post_id, username FROM triples GROUP BY post_id, username HAVING count(DISTINCT value) > 1
  UNION ALL SELECT 'bad_comments', 'null_comment_text', id, NULL FROM bad_comments WHERE text_content IS NULL
  UNION ALL SELECT 'bad_comments', 'blank_comment_text', id, NULL FROM bad_comments WHERE text_content IS NOT NULL AND trim(text_content, ' ') = ''
)
