"""Preparation of large text, page and vector collections for training language models."""
