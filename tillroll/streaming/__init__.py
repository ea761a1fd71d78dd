"""Structured Streaming versions of the feed jobs."""
