WITH v AS (SELECT DISTINCT * FROM votes)
SELECT post_id, sum(value)::BIGINT AS score, count(*) AS votes FROM v GROUP BY post_id
