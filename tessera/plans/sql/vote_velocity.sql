WITH v AS (SELECT DISTINCT * FROM votes),
ranked AS (
  SELECT post_id, created_at, row_number() OVER (PARTITION BY post_id ORDER BY created_at, id) AS n
  FROM v WHERE created_at IS NOT NULL
),
marks AS (
  SELECT post_id, max(CASE WHEN n = 10 THEN created_at END) AS t10, max(CASE WHEN n = 100 THEN created_at END) AS t100,
         max(CASE WHEN n = 1000 THEN created_at END) AS t1000
  FROM ranked WHERE n IN (10, 100, 1000) GROUP BY post_id
)
SELECT p.id AS post_id,
       (epoch_us(m.t10) - epoch_us(p.created_at)) / 3.6e9 AS hours_to_10,
       (epoch_us(m.t100) - epoch_us(p.created_at)) / 3.6e9 AS hours_to_100,
       (epoch_us(m.t1000) - epoch_us(p.created_at)) / 3.6e9 AS hours_to_1000
FROM posts p LEFT JOIN marks m ON m.post_id = p.id WHERE p.created_at IS NOT NULL
