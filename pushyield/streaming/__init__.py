"""Structured Streaming jobs over the delivery and revenue feeds."""
