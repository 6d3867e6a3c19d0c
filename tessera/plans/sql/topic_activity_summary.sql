WITH c AS (SELECT DISTINCT * FROM comments), v AS (SELECT DISTINCT * FROM votes)
SELECT t.id,
       (SELECT count(*) FROM posts p WHERE p.topic_id = t.id) AS posts,
       (SELECT count(*) FROM c JOIN posts p ON p.id = c.post_id WHERE p.topic_id = t.id) AS comments,
       (SELECT count(*) FROM v JOIN posts p ON p.id = v.post_id WHERE p.topic_id = t.id) AS votes,
       (SELECT coalesce(sum(v.value), 0) FROM v JOIN posts p ON p.id = v.post_id WHERE p.topic_id = t.id)::BIGINT AS score,
       (SELECT max(created_at) FROM posts p WHERE p.topic_id = t.id) AS last_post_at
FROM topics t
