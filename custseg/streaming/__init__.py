"""Structured Streaming jobs over the order messages."""
