"""Structured Streaming jobs.

A function named `*_job` builds a `StreamJob` from any streaming DataFrame and a target directory.
The matching `stream_*` function replays a stored log through that job and returns its final output.
"""
