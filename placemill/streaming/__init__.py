"""Structured Streaming jobs that keep tables correct despite late data, duplicates and restarts."""
