WITH RECURSIVE c AS (SELECT DISTINCT * FROM comments),
t AS (
  SELECT id, id AS root_comment_id FROM c WHERE parent_comment_id IS NULL
  UNION ALL
  SELECT c.id, t.root_comment_id FROM c JOIN t ON c.parent_comment_id = t.id
),
per_user AS (
  SELECT t.root_comment_id, c.user_id, count(*) AS n FROM t JOIN c ON c.id = t.id GROUP BY ALL
)
SELECT root_comment_id, sum(n)::BIGINT AS comments, count(user_id) AS participants,
       round(max(CASE WHEN user_id IS NOT NULL THEN n END) / sum(n), 6) AS top_participant_share
FROM per_user GROUP BY root_comment_id
