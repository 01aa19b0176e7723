"""Structured Streaming jobs over the poll feed and the run history."""
