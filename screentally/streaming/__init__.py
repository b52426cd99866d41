"""Structured Streaming jobs that monitor input folders for new files and incrementally update stored tables."""
