"""Structured Streaming jobs for incoming supplier data, scoring requests and predictions."""
