"""Relationships between titles based on viewing behavior."""
