"""Structured Streaming jobs over the value-delivery feed."""
