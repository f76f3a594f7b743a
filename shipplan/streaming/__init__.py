"""Structured Streaming versions of the history and report jobs."""
