"""Structured Streaming jobs that import log deliveries as they arrive."""
