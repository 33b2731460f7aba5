"""Semantic models: declare tables and metrics once, then query them by name."""
