SELECT book_id, line_no, value FROM book_lines WHERE value <> ''
