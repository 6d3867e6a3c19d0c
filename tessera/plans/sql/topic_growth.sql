WITH c AS (SELECT DISTINCT * FROM comments),
p AS (
  SELECT id, topic_id, user_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month
  FROM posts WHERE created_at IS NOT NULL
),
pc AS (SELECT topic_id, month, count(*) AS posts FROM p GROUP BY ALL),
firsts AS (
  SELECT topic_id, month, count(*) AS first_time_posters
  FROM (SELECT topic_id, user_id, min(month) AS month FROM p WHERE user_id IS NOT NULL GROUP BY ALL) GROUP BY ALL
),
cc AS (
  SELECT po.topic_id, date_trunc('month', c.created_at AT TIME ZONE 'UTC')::DATE AS month, count(*) AS comments
  FROM c JOIN posts po ON po.id = c.post_id WHERE c.created_at IS NOT NULL GROUP BY ALL
)
SELECT coalesce(pc.topic_id, cc.topic_id) AS topic_id, coalesce(pc.month, cc.month) AS month,
       coalesce(pc.posts, 0) AS posts, coalesce(cc.comments, 0) AS comments,
       coalesce(f.first_time_posters, 0) AS first_time_posters
FROM pc FULL JOIN cc ON pc.topic_id = cc.topic_id AND pc.month = cc.month
LEFT JOIN firsts f ON f.topic_id = coalesce(pc.topic_id, cc.topic_id) AND f.month = coalesce(pc.month, cc.month)
