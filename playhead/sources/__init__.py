"""Readers for input tables, log file archives and broker topics."""
