"""Structured Streaming jobs over crawl line files as they land (see ``jobs``)."""
