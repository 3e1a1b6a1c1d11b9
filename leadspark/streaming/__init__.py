"""Structured Streaming versions of the command jobs."""
