"""Structured Streaming jobs over arriving measure records."""
