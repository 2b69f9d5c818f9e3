"""Structured Streaming jobs over the matches feed."""
