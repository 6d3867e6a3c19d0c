WITH v AS (SELECT DISTINCT * FROM votes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, post_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
  FROM v WHERE user_id IS NOT NULL
)
SELECT user_id, post_id, id AS vote_id, value, created_at FROM ranked WHERE rn = 1
