"""Structured Streaming jobs over the JSON collection feed."""
