SELECT post_id, title, score, forum FROM posts
