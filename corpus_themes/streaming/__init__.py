"""Structured Streaming jobs: continuous extraction, merging and monitoring."""
