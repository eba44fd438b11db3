"""Structured Streaming jobs and the exactly-once kept tables they write."""
