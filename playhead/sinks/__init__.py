"""Sinks for writing Parquet tables and publishing keyed JSON messages to topics."""
