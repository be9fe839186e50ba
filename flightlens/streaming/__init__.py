"""Structured Streaming jobs over the yearly flight topics."""
