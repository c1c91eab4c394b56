"""Structured Streaming jobs over the tap feed."""
