"""Structured Streaming jobs over a landing folder of JSON event files."""
