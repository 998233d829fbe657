"""Structured Streaming jobs over arriving export files and survey rows."""
