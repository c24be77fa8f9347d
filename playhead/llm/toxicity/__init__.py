"""Toxicity scoring using a weighted finite-state grammar over clauses."""
