"""Structured Streaming jobs over arriving listing deliveries."""
