"""Structured Streaming jobs over rental and payment change files."""
