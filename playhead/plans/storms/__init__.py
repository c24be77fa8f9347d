"""Buffering storms: alerting, threshold calibration and root cause analysis."""
