"""Structured Streaming versions of the cleaning and revenue jobs."""
