"""Structured Streaming jobs. Each takes ``(spark, data_dir)`` and returns its result table.

A job rerun with the same ``output`` resumes from the checkpoints stored there. ``pace`` controls whether
it treats the input as complete, processes the available data and stops, or runs continuously.
"""
