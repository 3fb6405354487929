"""Structured Streaming jobs over arriving landed order batches."""
