WITH ranked AS (
  SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY created_at DESC, id DESC) AS rank, id AS post_id, created_at
  FROM posts WHERE created_at IS NOT NULL
)
SELECT topic_id, rank::INTEGER AS rank, post_id, created_at FROM ranked WHERE rank <= 20
