WITH c AS (SELECT DISTINCT * FROM comments)
SELECT p.topic_id, count(*) AS comments, max(c.created_at) AS last_comment_at
FROM c JOIN posts p ON p.id = c.post_id GROUP BY p.topic_id
