"""Structured Streaming jobs that incrementally merge new loads into lake tables."""
