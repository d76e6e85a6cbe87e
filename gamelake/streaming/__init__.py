"""Structured Streaming jobs over landed rows and stored games."""
