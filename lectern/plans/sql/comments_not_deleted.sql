SELECT * FROM comments WHERE body IS NOT NULL AND body <> '[deleted]'
