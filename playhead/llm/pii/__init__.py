"""Detection of personally identifiable information (PII) using weak supervision."""
