WITH c AS (SELECT DISTINCT * FROM comments), v AS (SELECT DISTINCT * FROM votes),
pa AS (SELECT user_id, count(*) AS n, max(created_at) AS last FROM posts GROUP BY user_id),
ca AS (SELECT user_id, count(*) AS n, max(created_at) AS last FROM c GROUP BY user_id),
va AS (SELECT user_id, count(*) AS n, max(created_at) AS last FROM v GROUP BY user_id),
ka AS (SELECT p.user_id, sum(v.value) AS karma FROM posts p JOIN v ON v.post_id = p.id GROUP BY p.user_id)
SELECT u.id, coalesce(pa.n, 0) AS posts, coalesce(ca.n, 0) AS comments, coalesce(va.n, 0) AS votes_cast,
       coalesce(ka.karma, 0)::BIGINT AS karma,
       (SELECT max(t) FROM (VALUES (pa.last), (ca.last), (va.last)) AS x(t)) AS last_activity
FROM users u LEFT JOIN pa ON pa.user_id = u.id LEFT JOIN ca ON ca.user_id = u.id
LEFT JOIN va ON va.user_id = u.id LEFT JOIN ka ON ka.user_id = u.id
