"""Structured Streaming jobs that process feed files as they arrive."""
