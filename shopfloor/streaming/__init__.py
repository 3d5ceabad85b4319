"""Structured Streaming jobs that apply order, payment and production changes as they arrive."""
