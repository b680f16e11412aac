"""Structured Streaming jobs that keep result tables current as delivered records arrive."""
