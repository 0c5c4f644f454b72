"""Structured Streaming jobs over arriving playback-log files."""
