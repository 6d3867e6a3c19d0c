-- Topics whose active users overlap most, from all pairs of topics.
WITH guests AS (SELECT post_id, user_id FROM comments UNION SELECT post_id, user_id FROM votes),
members AS (
  SELECT topic_id, user_id FROM posts WHERE user_id IS NOT NULL
  UNION SELECT p.topic_id, g.user_id FROM posts p JOIN guests g ON g.post_id = p.id WHERE g.user_id IS NOT NULL
),
known AS (SELECT * FROM members WHERE topic_id IN (SELECT id FROM topics)),
sizes AS (SELECT topic_id, count(*) AS n FROM known GROUP BY topic_id),
pairs AS (
  SELECT a.topic_id, b.topic_id AS related_topic_id, count(*) AS shared_users
  FROM known a JOIN known b ON a.user_id = b.user_id AND a.topic_id <> b.topic_id GROUP BY ALL
),
scored AS (
  SELECT p.*, shared_users / (a.n + b.n - shared_users) AS similarity
  FROM pairs p JOIN sizes a ON a.topic_id = p.topic_id JOIN sizes b ON b.topic_id = p.related_topic_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY similarity DESC, related_topic_id) AS rank FROM scored)
SELECT topic_id, rank::INT AS rank, related_topic_id, shared_users, similarity FROM ranked WHERE rank <= 5
