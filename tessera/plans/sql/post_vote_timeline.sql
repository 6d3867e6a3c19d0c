WITH v AS (SELECT DISTINCT * FROM votes),
daily AS (
  SELECT post_id, (created_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS votes, sum(value)::BIGINT AS day_score
  FROM v WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT post_id, day, votes, day_score,
       sum(day_score) OVER (PARTITION BY post_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_score
FROM daily
