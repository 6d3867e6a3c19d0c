WITH RECURSIVE c AS (SELECT DISTINCT * FROM comments),
seeds AS (SELECT id FROM c WHERE text_content IS NULL OR regexp_full_match(text_content, '\s*')),
sub AS (
  SELECT id, id AS seed_id FROM seeds
  UNION
  SELECT c.id, sub.seed_id FROM c JOIN sub ON c.parent_comment_id = sub.id WHERE c.id NOT IN (SELECT id FROM seeds)
)
SELECT id AS comment_id, seed_id FROM sub
