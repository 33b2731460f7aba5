"""Reusable DataFrame transformations, all robust to key skew."""
