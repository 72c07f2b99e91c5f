"""Reusable DataFrame transformations for the batch and streaming jobs."""
