"""Structured Streaming jobs.

Each job streams from a directory of Parquet files, checkpoints under its output directory and can
be stopped and restarted at any time. Results do not depend on micro-batch boundaries.
"""
