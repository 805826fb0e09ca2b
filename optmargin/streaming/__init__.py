"""Structured Streaming jobs over the deal feed and the quote lines."""
