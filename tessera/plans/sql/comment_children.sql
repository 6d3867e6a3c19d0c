WITH c AS (SELECT DISTINCT * FROM comments)
SELECT parent_comment_id,
       row_number() OVER (PARTITION BY parent_comment_id ORDER BY created_at ASC NULLS LAST, id)::INTEGER AS position,
       id, post_id, user_id, text_content, created_at
FROM c WHERE parent_comment_id IS NOT NULL
