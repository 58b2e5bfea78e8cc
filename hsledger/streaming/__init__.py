"""Structured Streaming jobs over landed statistics files."""
