"""Structured Streaming versions of the incremental posting jobs."""
