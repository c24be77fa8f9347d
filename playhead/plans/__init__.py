"""Batch jobs, grouped by subject area.

A job is a function of `(spark, data_dir)` that returns its result. Jobs that write tables also
take a `target` directory, which defaults to a new one under `spark.checkpoint.dir`.
"""
