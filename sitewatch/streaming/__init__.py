"""Structured Streaming jobs that incrementally update a warehouse from a landing folder."""
