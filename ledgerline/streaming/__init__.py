"""Structured Streaming jobs over invoice files and check results."""
