WITH tokens AS (
  SELECT id AS post_id, trim(t, ' ') AS username, 1::SMALLINT AS value FROM (SELECT id, unnest(string_split(upvotes, ',')) AS t FROM bad_posts)
  UNION ALL
  SELECT id, trim(t, ' '), -1::SMALLINT FROM (SELECT id, unnest(string_split(downvotes, ',')) AS t FROM bad_posts)
)
SELECT DISTINCT post_id, username, value FROM tokens WHERE username <> ''
