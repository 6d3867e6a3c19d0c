WITH RECURSIVE c AS (SELECT DISTINCT * FROM comments),
walk AS (
  SELECT id AS start, parent_comment_id AS cur FROM c WHERE parent_comment_id IS NOT NULL
  UNION
  SELECT w.start, c.parent_comment_id FROM walk w JOIN c ON c.id = w.cur WHERE c.parent_comment_id IS NOT NULL
),
members AS (SELECT DISTINCT start FROM walk WHERE cur = start)
SELECT m.start AS comment_id, count(DISTINCT w.cur)::INTEGER AS cycle_length
FROM members m JOIN walk w ON w.start = m.start GROUP BY m.start
