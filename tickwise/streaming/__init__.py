"""Structured Streaming jobs over price deliveries and request logs."""
