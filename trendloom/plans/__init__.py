"""Batch jobs.

Each job is defined as a DataFrame transformation, followed by a `(spark, data_dir)` entry point
that runs it with standard settings on the tables in that directory.
"""
