WITH v AS (SELECT DISTINCT * FROM votes)
SELECT p.id, coalesce(sum(v.value), 0)::BIGINT AS score
FROM posts p LEFT JOIN v ON v.post_id = p.id GROUP BY p.id
