"""Viewing sessions: sessionization, incremental updates and summary reports."""
