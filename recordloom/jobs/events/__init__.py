"""Batch and streaming jobs over the order event log."""
