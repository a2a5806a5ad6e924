"""Reusable DataFrame transformations: merges, constraint checks, skew handling and graph algorithms."""
