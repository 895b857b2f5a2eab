"""Incremental jobs that follow the landing folder with Structured Streaming."""
