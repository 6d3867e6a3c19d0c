SELECT id, topic_id, user_id, title, url, text_content, created_at FROM posts
WHERE url = 'https://amberowl.example/story/0'
