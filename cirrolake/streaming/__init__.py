"""Structured Streaming jobs that incrementally update the lake and its monitoring tables."""
