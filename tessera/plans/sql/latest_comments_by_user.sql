WITH c AS (SELECT DISTINCT * FROM comments),
ranked AS (
  SELECT c.user_id, row_number() OVER (PARTITION BY c.user_id ORDER BY c.created_at DESC NULLS FIRST, c.id DESC) AS rank,
         c.id, c.post_id, c.parent_comment_id, c.text_content, c.created_at
  FROM c JOIN users u ON u.id = c.user_id
)
SELECT user_id, rank::INTEGER AS rank, id, post_id, parent_comment_id, text_content, created_at FROM ranked WHERE rank <= 20
