"""Structured Streaming jobs that incrementally update forum tables."""
