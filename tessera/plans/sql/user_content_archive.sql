WITH items AS (
  SELECT user_id, 'post' AS kind, id AS item_id, id AS post_id, title AS content, created_at FROM posts
  UNION ALL SELECT user_id, 'comment', id, post_id, text_content, created_at FROM (SELECT DISTINCT * FROM comments)
  UNION ALL SELECT user_id, 'vote', id, post_id, value::VARCHAR, created_at FROM (SELECT DISTINCT * FROM votes)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, kind, item_id DESC) AS position,
       kind, item_id, post_id, content, created_at
FROM items WHERE user_id IN (SELECT id FROM users)
