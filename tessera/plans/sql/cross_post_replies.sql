WITH c AS (SELECT DISTINCT * FROM comments)
SELECT r.id, r.post_id, r.parent_comment_id, p.post_id AS parent_post_id
FROM c r JOIN c p ON p.id = r.parent_comment_id WHERE r.post_id <> p.post_id
