"""Batch jobs that read from a data root and write to an output path.

If no output path is given, a job writes to a new folder under ``spark.checkpoint.dir``.
"""
