WITH c AS (SELECT DISTINCT * FROM comments), v AS (SELECT DISTINCT * FROM votes),
va AS (SELECT post_id, count(*) FILTER (WHERE value = 1) AS up, count(*) FILTER (WHERE value = -1) AS down,
              count(*) FILTER (WHERE value NOT IN (1, -1)) AS other, sum(value) AS score FROM v GROUP BY post_id),
ca AS (SELECT post_id, count(*) AS n, count(DISTINCT user_id) AS users FROM c GROUP BY post_id)
SELECT p.id, coalesce(va.up, 0) AS upvotes, coalesce(va.down, 0) AS downvotes, coalesce(va.other, 0) AS other_votes,
       coalesce(va.score, 0)::BIGINT AS score, coalesce(ca.n, 0) AS comments, coalesce(ca.users, 0) AS commenters
FROM posts p LEFT JOIN va ON va.post_id = p.id LEFT JOIN ca ON ca.post_id = p.id
