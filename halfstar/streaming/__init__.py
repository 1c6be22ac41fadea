"""Structured Streaming jobs over the feed of new ratings."""
