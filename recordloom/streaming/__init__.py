"""Restartable Structured Streaming consumers."""
