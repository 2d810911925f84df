"""Structured Streaming jobs that keep results, features, state and scores current."""
