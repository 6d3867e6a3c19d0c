WITH c AS (SELECT DISTINCT * FROM comments), v AS (SELECT DISTINCT * FROM votes),
cohort AS (
  SELECT id AS user_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS cohort_month
  FROM users WHERE created_at IS NOT NULL
),
events AS (
  SELECT DISTINCT user_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS active_month FROM (
    SELECT user_id, created_at FROM posts UNION ALL SELECT user_id, created_at FROM c
    UNION ALL SELECT user_id, created_at FROM v
  ) WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
lags AS (
  SELECT k.cohort_month, date_diff('month', k.cohort_month, e.active_month) AS lag
  FROM events e JOIN cohort k ON k.user_id = e.user_id
)
SELECT k.cohort_month, count(*) AS users,
       coalesce((SELECT count(*) FROM lags l WHERE l.cohort_month = k.cohort_month AND l.lag = 1), 0) AS active_after_1,
       coalesce((SELECT count(*) FROM lags l WHERE l.cohort_month = k.cohort_month AND l.lag = 3), 0) AS active_after_3,
       coalesce((SELECT count(*) FROM lags l WHERE l.cohort_month = k.cohort_month AND l.lag = 12), 0) AS active_after_12
FROM cohort k GROUP BY k.cohort_month
