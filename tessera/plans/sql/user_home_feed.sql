-- The newest posts that each user hasn't dealt with, over all posts of the user's topics.
WITH dealt AS (
  SELECT user_id, id AS post_id FROM posts UNION SELECT user_id, post_id FROM comments UNION SELECT user_id, post_id FROM votes
),
members AS (
  SELECT DISTINCT d.user_id, p.topic_id FROM dealt d JOIN posts p ON p.id = d.post_id
  WHERE d.user_id IN (SELECT id FROM users) AND p.topic_id IN (SELECT id FROM topics)
),
ranked AS (
  SELECT m.user_id, p.id AS post_id, p.topic_id, p.created_at,
         row_number() OVER (PARTITION BY m.user_id ORDER BY p.created_at DESC NULLS FIRST, p.id DESC) AS rank
  FROM members m JOIN posts p USING (topic_id)
  WHERE NOT EXISTS (SELECT 1 FROM dealt d WHERE d.user_id = m.user_id AND d.post_id = p.id)
)
SELECT user_id, rank::INT AS rank, post_id, topic_id, created_at FROM ranked WHERE rank <= 20
