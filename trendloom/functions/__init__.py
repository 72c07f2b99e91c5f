"""Stateless column expressions that run in the JVM, for both batch and streaming DataFrames."""
