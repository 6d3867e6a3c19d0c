SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows, (SELECT count(DISTINCT id) FROM users) AS distinct_ids
UNION ALL SELECT 'topics', (SELECT count(*) FROM topics), (SELECT count(*) FROM (SELECT DISTINCT * FROM topics)), (SELECT count(DISTINCT id) FROM topics)
UNION ALL SELECT 'posts', (SELECT count(*) FROM posts), (SELECT count(*) FROM (SELECT DISTINCT * FROM posts)), (SELECT count(DISTINCT id) FROM posts)
UNION ALL SELECT 'comments', (SELECT count(*) FROM comments), (SELECT count(*) FROM (SELECT DISTINCT * FROM comments)), (SELECT count(DISTINCT id) FROM comments)
UNION ALL SELECT 'votes', (SELECT count(*) FROM votes), (SELECT count(*) FROM (SELECT DISTINCT * FROM votes)), (SELECT count(DISTINCT id) FROM votes)
