"""Structured Streaming jobs.

Each `*_job` function builds a job on a live topic that can be started with any trigger. The
`(spark, data_dir)` query that follows it runs the same job on a stored log and returns its output.
"""
