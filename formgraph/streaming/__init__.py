"""Structured Streaming jobs over the header change feed."""
