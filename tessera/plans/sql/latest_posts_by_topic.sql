WITH ranked AS (
  SELECT p.topic_id, row_number() OVER (PARTITION BY p.topic_id ORDER BY p.created_at DESC NULLS FIRST, p.id DESC) AS rank,
         p.id, p.user_id, p.title, p.url, p.text_content, p.created_at
  FROM posts p JOIN topics t ON t.id = p.topic_id
)
SELECT topic_id, rank::INTEGER AS rank, id, user_id, title, url, text_content, created_at FROM ranked WHERE rank <= 20
