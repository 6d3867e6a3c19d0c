-- Every violation of the normalised schema's rules; exact copies count once.
WITH
  d_users AS (SELECT DISTINCT * FROM users),
  d_topics AS (SELECT DISTINCT * FROM topics),
  d_posts AS (SELECT DISTINCT * FROM posts),
  d_comments AS (SELECT DISTINCT * FROM comments),
  d_votes AS (SELECT DISTINCT * FROM votes)
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'not_null' AS rule, 'username' AS column_name, id AS row_id FROM d_users WHERE username IS NULL
  UNION ALL SELECT 'users' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, id AS row_id FROM d_users WHERE created_at IS NULL
  UNION ALL SELECT 'topics' AS table_name, 'not_null' AS rule, 'name' AS column_name, id AS row_id FROM d_topics WHERE name IS NULL
  UNION ALL SELECT 'topics' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, id AS row_id FROM d_topics WHERE created_at IS NULL
  UNION ALL SELECT 'posts' AS table_name, 'not_null' AS rule, 'topic_id' AS column_name, id AS row_id FROM d_posts WHERE topic_id IS NULL
  UNION ALL SELECT 'posts' AS table_name, 'not_null' AS rule, 'title' AS column_name, id AS row_id FROM d_posts WHERE title IS NULL
  UNION ALL SELECT 'posts' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, id AS row_id FROM d_posts WHERE created_at IS NULL
  UNION ALL SELECT 'comments' AS table_name, 'not_null' AS rule, 'post_id' AS column_name, id AS row_id FROM d_comments WHERE post_id IS NULL
  UNION ALL SELECT 'comments' AS table_name, 'not_null' AS rule, 'text_content' AS column_name, id AS row_id FROM d_comments WHERE text_content IS NULL
  UNION ALL SELECT 'comments' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, id AS row_id FROM d_comments WHERE created_at IS NULL
  UNION ALL SELECT 'votes' AS table_name, 'not_null' AS rule, 'post_id' AS column_name, id AS row_id FROM d_votes WHERE post_id IS NULL
  UNION ALL SELECT 'votes' AS table_name, 'not_null' AS rule, 'value' AS column_name, id AS row_id FROM d_votes WHERE value IS NULL
  UNION ALL SELECT 'votes' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, id AS row_id FROM d_votes WHERE created_at IS NULL
  UNION ALL SELECT 'users', 'max_length', 'username', id FROM d_users WHERE length(username) > 25
  UNION ALL SELECT 'topics', 'max_length', 'name', id FROM d_topics WHERE length(name) > 30
  UNION ALL SELECT 'topics', 'max_length', 'description', id FROM d_topics WHERE length(description) > 500
  UNION ALL SELECT 'posts', 'max_length', 'title', id FROM d_posts WHERE length(title) > 100
  UNION ALL SELECT 'users', 'unique', 'id', id FROM d_users WHERE id IS NOT NULL AND (id) IN (SELECT (id) FROM d_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'users', 'unique', 'username', id FROM d_users WHERE username IS NOT NULL AND (username) IN (SELECT (username) FROM d_users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)
  UNION ALL SELECT 'topics', 'unique', 'id', id FROM d_topics WHERE id IS NOT NULL AND (id) IN (SELECT (id) FROM d_topics WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'topics', 'unique', 'name', id FROM d_topics WHERE name IS NOT NULL AND (name) IN (SELECT (name) FROM d_topics WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
  UNION ALL SELECT 'posts', 'unique', 'id', id FROM d_posts WHERE id IS NOT NULL AND (id) IN (SELECT (id) FROM d_posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'comments', 'unique', 'id', id FROM d_comments WHERE id IS NOT NULL AND (id) IN (SELECT (id) FROM d_comments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'votes', 'unique', 'id', id FROM d_votes WHERE id IS NOT NULL AND (id) IN (SELECT (id) FROM d_votes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'votes', 'unique', 'user_id,post_id', id FROM d_votes WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND (user_id, post_id) IN (SELECT (user_id, post_id) FROM d_votes WHERE user_id IS NOT NULL AND post_id IS NOT NULL GROUP BY user_id, post_id HAVING count(*) > 1)
  UNION ALL SELECT 'topics', 'foreign_key', 'created_by', id FROM d_topics WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM d_users WHERE id IS NOT NULL)
  UNION ALL SELECT 'posts', 'foreign_key', 'topic_id', id FROM d_posts WHERE topic_id IS NOT NULL AND topic_id NOT IN (SELECT id FROM d_topics WHERE id IS NOT NULL)
  UNION ALL SELECT 'posts', 'foreign_key', 'user_id', id FROM d_posts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM d_users WHERE id IS NOT NULL)
  UNION ALL SELECT 'comments', 'foreign_key', 'post_id', id FROM d_comments WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM d_posts WHERE id IS NOT NULL)
  UNION ALL SELECT 'comments', 'foreign_key', 'user_id', id FROM d_comments WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM d_users WHERE id IS NOT NULL)
  UNION ALL SELECT 'comments', 'foreign_key', 'parent_comment_id', id FROM d_comments WHERE parent_comment_id IS NOT NULL AND parent_comment_id NOT IN (SELECT id FROM d_comments WHERE id IS NOT NULL)
  UNION ALL SELECT 'votes', 'foreign_key', 'post_id', id FROM d_votes WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM d_posts WHERE id IS NOT NULL)
  UNION ALL SELECT 'votes', 'foreign_key', 'user_id', id FROM d_votes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM d_users WHERE id IS NOT NULL)
  UNION ALL SELECT 'posts', 'exactly_one', 'url,text_content', id FROM d_posts WHERE (url IS NULL) = (text_content IS NULL)
  UNION ALL SELECT 'votes', 'domain', 'value', id FROM d_votes WHERE value IS NOT NULL AND value NOT IN (-1, 1)
  UNION ALL SELECT 'users', 'non_empty', 'username', id FROM d_users WHERE trim(username, ' ') = ''
  UNION ALL SELECT 'topics', 'non_empty', 'name', id FROM d_topics WHERE trim(name, ' ') = ''
  UNION ALL SELECT 'posts', 'non_empty', 'title', id FROM d_posts WHERE trim(title, ' ') = ''
  UNION ALL SELECT 'comments', 'non_empty', 'text_content', id FROM d_comments WHERE trim(text_content, ' ') = ''
)
