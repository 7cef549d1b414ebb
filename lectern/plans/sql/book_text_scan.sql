SELECT book_id, line_no, value FROM book_lines ORDER BY book_id, line_no
