"""Inputs: stored tables, storage listings, and openers that answer URL
requests on executors (real HTTP/file URLs, or a recorded host replayed from
tables)."""
