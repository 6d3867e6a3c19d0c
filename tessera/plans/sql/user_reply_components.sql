WITH RECURSIVE c AS (SELECT DISTINCT * FROM comments),
edges AS (
  SELECT DISTINCT r.user_id AS a, p.user_id AS b FROM c r JOIN c p ON p.id = r.parent_comment_id
  WHERE r.user_id IS NOT NULL AND p.user_id IS NOT NULL AND r.user_id <> p.user_id
),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach AS (
  SELECT a AS v, a AS w FROM und
  UNION
  SELECT r.v, u.b FROM reach r JOIN und u ON u.a = r.w
)
SELECT v AS user_id, min(w) AS component_id FROM reach GROUP BY v
