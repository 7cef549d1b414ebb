"""Preparation of training text: copies, repeats, leaks, secrets, scores and tokens.

Every operator takes a table of documents and returns a table. Texts are read
whole; what one operator gathers between passes goes to the session's shared
work folder, so a lost executor only costs the tasks it was running.
"""
