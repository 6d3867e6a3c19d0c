WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM votes) WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, post_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
),
up AS (SELECT user_id, post_id FROM latest WHERE value = 1),
given AS (SELECT user_id, count(*) AS n FROM up GROUP BY user_id),
backed AS (SELECT up.user_id AS voter, p.user_id AS author, count(*) AS n FROM up JOIN posts p ON p.id = up.post_id GROUP BY ALL)
SELECT a.voter AS user_a, a.author AS user_b, a.n AS a_to_b, b.n AS b_to_a, a.n / ga.n AS a_share, b.n / gb.n AS b_share
FROM backed a JOIN backed b ON b.voter = a.author AND b.author = a.voter
JOIN given ga ON ga.user_id = a.voter JOIN given gb ON gb.user_id = b.voter
WHERE a.voter < a.author
