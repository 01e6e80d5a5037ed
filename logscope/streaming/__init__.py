"""Restartable Structured Streaming versions of the log, text and store jobs."""
