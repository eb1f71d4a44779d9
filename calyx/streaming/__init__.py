"""Structured Streaming versions of the delivery jobs."""
