WITH ranked AS (
  SELECT p.user_id, row_number() OVER (PARTITION BY p.user_id ORDER BY p.created_at DESC NULLS FIRST, p.id DESC) AS rank,
         p.id, p.topic_id, p.title, p.url, p.text_content, p.created_at
  FROM posts p JOIN users u ON u.id = p.user_id
)
SELECT user_id, rank::INTEGER AS rank, id, topic_id, title, url, text_content, created_at FROM ranked WHERE rank <= 20
