"""Restartable Structured Streaming stages that jobs chain together."""
