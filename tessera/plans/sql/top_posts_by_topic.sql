WITH v AS (SELECT DISTINCT * FROM votes),
scores AS (SELECT p.id, p.topic_id, coalesce(sum(v.value), 0)::BIGINT AS score FROM posts p LEFT JOIN v ON v.post_id = p.id GROUP BY p.id, p.topic_id),
ranked AS (
  SELECT s.topic_id, row_number() OVER (PARTITION BY s.topic_id ORDER BY s.score DESC, s.id) AS rank, s.id AS post_id, s.score
  FROM scores s JOIN topics t ON t.id = s.topic_id
)
SELECT topic_id, rank::INTEGER AS rank, post_id, score FROM ranked WHERE rank <= 10
