"""Expressions for timestamps, aggregates, sketches, JSON values and validation rules."""
