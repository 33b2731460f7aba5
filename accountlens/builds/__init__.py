"""Derived tables. Each has a transformation that builds its DataFrame and a job that writes it."""
