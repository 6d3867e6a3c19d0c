WITH c AS (SELECT DISTINCT * FROM comments), v AS (SELECT DISTINCT * FROM votes),
ev AS (
  SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, 'p' AS kind, user_id FROM posts WHERE created_at IS NOT NULL
  UNION ALL SELECT (created_at AT TIME ZONE 'UTC')::DATE, 'c', user_id FROM c WHERE created_at IS NOT NULL
  UNION ALL SELECT (created_at AT TIME ZONE 'UTC')::DATE, 'v', user_id FROM v WHERE created_at IS NOT NULL
)
SELECT day, count(*) FILTER (WHERE kind = 'p') AS posts, count(*) FILTER (WHERE kind = 'c') AS comments,
       count(*) FILTER (WHERE kind = 'v') AS votes, count(DISTINCT user_id) AS active_users
FROM ev GROUP BY day
