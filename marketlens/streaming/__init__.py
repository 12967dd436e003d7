"""Structured Streaming jobs over the marketplace exports."""
