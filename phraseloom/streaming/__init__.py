"""Structured Streaming jobs that incrementally update the store, match results and statistics."""
