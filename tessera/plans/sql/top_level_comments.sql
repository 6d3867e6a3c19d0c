WITH c AS (SELECT DISTINCT * FROM comments)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY created_at ASC NULLS LAST, id)::INTEGER AS position,
       id, user_id, text_content, created_at
FROM c WHERE parent_comment_id IS NULL
