"""Structured Streaming forms of the jobs that are re-run on newly arrived data."""
