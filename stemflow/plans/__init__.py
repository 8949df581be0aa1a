"""Warehouse jobs: each reads source frames and refreshes its target tables."""
