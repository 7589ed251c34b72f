"""Structured Streaming jobs over landed flight rows and raw landing lines."""
