WITH ranked AS (
  SELECT url, id, user_id, row_number() OVER (PARTITION BY url ORDER BY created_at ASC NULLS LAST, id) AS rn FROM posts
  WHERE url IS NOT NULL
)
SELECT url, count(*) AS posts, count(DISTINCT user_id) AS users, max(CASE WHEN rn = 1 THEN id END) AS first_post_id
FROM ranked GROUP BY url HAVING count(*) >= 2
