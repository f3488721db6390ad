"""Structured Streaming jobs over the crawl, push and check-result streams."""
