"""Structured Streaming variants of the usage jobs."""
