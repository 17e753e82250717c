"""Structured Streaming versions of the request-side jobs."""
