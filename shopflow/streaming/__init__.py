"""Structured Streaming jobs over the sales, returns and fetch feeds."""
