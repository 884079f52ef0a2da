"""Structured Streaming jobs that serve search requests and incrementally update stored tables."""
