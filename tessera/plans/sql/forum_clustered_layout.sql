SELECT 'posts' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM posts)) AS rows
UNION ALL SELECT 'comments', (SELECT count(*) FROM (SELECT DISTINCT * FROM comments))
UNION ALL SELECT 'votes', (SELECT count(*) FROM (SELECT DISTINCT * FROM votes))
