"""Structured Streaming versions of the watershed and cost-share jobs."""
