"""Exact Jaccard similarity self-join of documents on their word shingles."""
